import random
from collections import defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, least, lit

from reelmart.operators.joins import find_hot_keys, join_in_tiles
from reelmart.operators.pairs import (
    find_cooccurring_pairs,
    find_cooccurrences,
    find_similar_sets,
)
from reelmart.operators.rows import create_literal_df
from tests.helpers import assert_same_rows


def generate_memberships(seed):
    rng = random.Random(seed)
    sizes = [38, 30, 30, 12, *[rng.randint(1, 7) for _ in range(40)]]
    return [
        (group, member)
        for group, size in enumerate(sizes)
        for member in rng.sample(range(40), size)
    ]


def group_into_sets(rows, key_index):
    sets = defaultdict(set)
    for row in rows:
        sets[row[key_index]].add(row[1 - key_index])
    return dict(sorted(sets.items()))


@pytest.mark.parametrize("min_shared", [1, 2, 4])
def test_cooccurring_pairs_match_brute_force(spark, large, min_shared):
    rows = generate_memberships(min_shared)
    shared_groups = {
        (a, b): groups_a & groups_b
        for (a, groups_a), (b, groups_b) in combinations(
            group_into_sets(rows, 1).items(), 2
        )
    }
    expected = [
        (*pair, len(groups), sum(groups))
        for pair, groups in shared_groups.items()
        if len(groups) >= min_shared
    ]
    actual_df = find_cooccurring_pairs(
        create_literal_df(spark, rows, "g int, m int"),
        None,
        "g",
        "m",
        min_shared,
        F.sum("g"),
    )
    assert_same_rows(actual_df, expected)


def test_cooccurring_pairs_across_two_inputs_match_brute_force(spark, large):
    left = generate_memberships(5)
    right = generate_memberships(6)
    shared_groups = {
        (a, b): x & y
        for (a, x), (b, y) in product(
            group_into_sets(left, 1).items(), group_into_sets(right, 1).items()
        )
        if a != b
    }
    actual_df = find_cooccurring_pairs(
        *[create_literal_df(spark, rows, "g int, m int") for rows in (left, right)],
        "g",
        "m",
        3,
    )
    assert_same_rows(
        actual_df,
        [
            (*pair, len(groups))
            for pair, groups in shared_groups.items()
            if len(groups) >= 3
        ],
    )


def test_large_groups_are_counted_without_pair_expansion(spark):
    """Expanding either large group into pairs would produce five billion rows."""
    large_groups_df = spark.range(100_000).select(
        explode(lit([-1, -2])).alias("g"), col("id").alias("m")
    )
    small_groups_df = create_literal_df(
        spark, [(1, 10), (1, 11), (1, -5), (2, 11), (2, 12)], "g int, m long"
    )
    assert_same_rows(
        find_cooccurring_pairs(
            large_groups_df.union(small_groups_df), None, "g", "m", 3
        ),
        [(10, 11, 3), (11, 12, 3)],
    )


def test_candidate_pairs_are_pruned_for_members_of_three_large_groups(spark):
    """Members are the cells of a 27x27x27 grid, each belonging to one group per axis.

    Only the first and last members have the same coordinates, so only they share all three groups.
    """
    group_col = expr(
        "explode(array(id % 27, 100 + id div 27 % 27, 200 + id div 729 % 27))"
    ).alias("g")
    memberships_df = spark.range(27**3 + 1).select(group_col, col("id").alias("m"))
    # Pairing each member with every member of just one of its groups would produce seven million pairs.
    assert find_cooccurrences(memberships_df, None, "g", "m", 3).count() < 600_000
    assert_same_rows(
        find_cooccurring_pairs(memberships_df, None, "g", "m", 3), [(0, 27**3, 3)]
    )


def test_find_hot_keys_does_not_cap_number_of_keys(spark):
    assert (
        find_hot_keys(
            spark.range(31_500).selectExpr("id % 10500 AS g"), ["g"], limit=2
        ).count()
        == 10_500
    )


@pytest.mark.parametrize(("threshold", "min_size"), [(0.6, 5), (0.25, 1)])
def test_similar_sets_match_brute_force_jaccard(spark, large, threshold, min_size):
    boundary_rows = (
        [(100, e) for e in range(8)]
        + [(101, e) for e in range(2, 10)]
        + [(102, 50), (103, 50)]
    )
    rows = generate_memberships(3) + boundary_rows
    sets = {
        key: elements
        for key, elements in group_into_sets(rows, 0).items()
        if len(elements) >= min_size
    }
    scored_pairs = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
    ]
    actual_df = find_similar_sets(
        create_literal_df(spark, rows, "s int, e int"), "s", "e", threshold, min_size
    )
    assert_same_rows(actual_df, [row for row in scored_pairs if row[3] >= threshold])


@pytest.mark.parametrize("n_common", [2, 3])
def test_elements_common_to_all_sets_are_counted_without_generating_candidates(
    spark, n_common
):
    """All 100,000 sets share `n_common` of their five elements. Only the last two sets also share the rest."""
    common_elements = [lit(-1 - n) for n in range(n_common)]
    rare_elements = [least("id", lit(99_998)) * 3 + n for n in range(5 - n_common)]
    sets_df = spark.range(100_000).select(
        "id", explode(array(*common_elements, *rare_elements)).alias("e")
    )
    assert_same_rows(
        find_similar_sets(sets_df, "id", "e", 0.6, 5), [(99_998, 99_999, 5, 1.0)]
    )


def test_tiled_join_does_not_replicate_large_side_when_other_side_is_small(
    spark, large
):
    """Replicating the large side once for each of its own buckets would produce ten billion rows."""
    large_df, small_df = (
        spark.range(n).select((col("id") * 0).alias("g"), col("id").alias(f"of_{n}"))
        for n in (200_000, 2)
    )
    assert join_in_tiles(large_df, small_df, "g").count() == 400_000


def test_tiled_join_matches_plain_join(spark, large):
    left_df = create_literal_df(spark, generate_memberships(1), "g int, a int")
    right_df = create_literal_df(spark, generate_memberships(2), "g int, b int")
    assert_same_rows(join_in_tiles(left_df, right_df, "g"), left_df.join(right_df, "g"))

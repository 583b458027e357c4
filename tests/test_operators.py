import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, floor, lit, spark_partition_id

from reelmart.operators.joins import equi_join, laid_out, lookup_join, map_category
from reelmart.operators.keys import drop_non_unique_keys, with_key_count
from reelmart.operators.quantiles import exact_quantiles
from reelmart.operators.rows import (
    drop_nulls,
    create_literal_df,
    select_except,
    filter_at_most,
)
from reelmart.operators.sampling import (
    sample_one_per_key,
    sample_per_key,
    with_random_rank,
)
from reelmart.operators.windows import (
    following,
    group_sum,
    apply_sliced_window,
    sliced_lag,
    running_sum,
    top_k_per_key,
    with_row_number,
)
from reelmart.runtime.session import session_settings
from reelmart.runtime.sizing import ROWS_PER_TASK, SHUFFLE_PARTITIONS
from tests.helpers import assert_same_rows, physical_plan, collect_rows

SKEWED_ROWS = [
    (key, number)
    for number, key in enumerate([1] * 120 + [None] * 60 + [*range(2, 62)] * 3)
]
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture
def skewed(spark):
    return create_literal_df(spark, SKEWED_ROWS, "k int, v int").repartition(8, "v")


def largest_partition_fraction(df):
    sizes = Counter(
        partition_id
        for (partition_id,) in collect_rows(df.select(spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


def test_projections_and_filters(spark):
    df = create_literal_df(
        spark,
        [(1, 2024, "a"), (2, 2025, "b"), (3, None, "c")],
        "id int, date int, name string",
    )
    assert select_except(df, ["date", "unknown"]).columns == ["id", "name"]
    assert_same_rows(drop_nulls(df, ["date"]).select("id"), [(1,), (2,)])
    assert_same_rows(filter_at_most(df, "date", 2024).select("id"), [(1,)])


def test_all_rows_with_duplicate_keys_are_dropped(spark):
    rows = [
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (3, "c"),
        (3, None),
        (4, None),
        (None, "alone"),
    ]
    df = create_literal_df(spark, rows, "id int, name string")
    assert_same_rows(
        drop_non_unique_keys(df, ["id"]), [(1, "a"), (4, None), (None, "alone")]
    )
    assert_same_rows(
        drop_non_unique_keys(df.union(df.filter("id IS NULL")), ["id"]),
        [(1, "a"), (4, None)],
    )


def test_key_counts_treat_null_as_one_key(large, skewed):
    counts = Counter(key for key, _ in SKEWED_ROWS)
    assert_same_rows(
        with_key_count(skewed, ["k"]), [(*row, counts[row[0]]) for row in SKEWED_ROWS]
    )


def test_map_category_uses_exact_match_or_default(spark):
    df = create_literal_df(
        spark, [("grief",), ("Grief",), ("grief ",), (None,)], "theme string"
    )
    lookup_df = create_literal_df(
        spark, [("grief", "Drama")], "theme string, kind string"
    )
    expected = [
        ("grief", "Drama"),
        ("Grief", "Other"),
        ("grief ", "Other"),
        (None, "Other"),
    ]
    assert_same_rows(map_category(df, lookup_df, "theme", "kind", "Other"), expected)


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, large, skewed, how, nulls_match):
    lookup_df = create_literal_df(
        spark,
        [(1, "hot"), (1, "again"), (None, "null"), (2, "cold"), (99, "unused")],
        "k int, w string",
    )
    salted_df = lookup_join(skewed, lookup_df, ["k"], how, nulls_match)
    assert "_salt" in physical_plan(salted_df)
    assert_same_rows(salted_df, equi_join(skewed, lookup_df, ["k"], how, nulls_match))


def test_small_lookup_is_broadcast_without_salting(spark, skewed):
    plan = physical_plan(
        lookup_join(
            skewed, create_literal_df(spark, [(1, "a")], "k int, w string"), ["k"]
        )
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_lookup_join_spreads_hot_key_across_partitions(spark, large):
    hot_key_df = spark.range(800, numPartitions=32).select((col("id") * 0).alias("k"))
    with session_settings(spark, NO_COALESCING | {SHUFFLE_PARTITIONS: 32}):
        assert (
            largest_partition_fraction(
                lookup_join(hot_key_df, spark.range(5).toDF("k"), ["k"])
            )
            <= 1 / 8
        )


def test_lookup_join_is_salted_when_hot_keys_exceed_broadcast_limit(
    spark, large, skewed, monkeypatch
):
    monkeypatch.setattr("reelmart.operators.joins.MAX_BROADCAST_BYTES", 0)
    joined_df = lookup_join(
        skewed, create_literal_df(spark, [(1,), (2,)], "k int"), ["k"]
    )
    assert "_salt" in physical_plan(joined_df) and "Broadcast" not in physical_plan(
        joined_df
    )
    assert_same_rows(joined_df, [row for row in SKEWED_ROWS if row[0] in (1, 2)])


def test_top_k_prefilters_each_partition_for_large_k(spark):
    df = spark.range(5_000, numPartitions=4).selectExpr("id % 2 AS k", "id")
    top_k_df = top_k_per_key(df, ["k"], ["id"], 1_001, "place")
    assert physical_plan(top_k_df).count("row_number()") == 2
    assert_same_rows(top_k_df, [(n % 2, n, n // 2 + 1) for n in range(2_002)])


def test_prepartitioned_table_supports_repeated_joins_and_is_unpersisted(
    spark, large, skewed, monkeypatch
):
    # Pin the partition count: a table this small would get one partition per core, making skew machine-dependent.
    monkeypatch.setattr("reelmart.operators.joins.partitions_for", lambda df: 8)
    with laid_out(skewed, "k") as join:
        for keys in ([1, 2], [3]):
            joined_df = join(
                create_literal_df(spark, [(key,) for key in keys], "k int")
            )
            assert_same_rows(joined_df, [row for row in SKEWED_ROWS if row[0] in keys])
        assert (
            largest_partition_fraction(join(create_literal_df(spark, [(1,)], "k int")))
            < 0.5
        )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_sliced_windows_match_unsliced_windows(skewed):
    v = col("v")
    functions = {
        "before": sliced_lag(v),
        "after": following(v),
        "so_far": running_sum(v),
        "total": group_sum(v),
    }
    groups = defaultdict(list)
    for key, value in SKEWED_ROWS:
        groups[key].append(value)
    expected = [
        (key, *row, sum(values))
        for key, values in groups.items()
        for row in zip(values, [None, *values], [*values[1:], None], accumulate(values))
    ]
    assert_same_rows(
        apply_sliced_window(skewed, ["k"], v, floor(v / 7), **functions), expected
    )


def test_rows_are_numbered_across_partitions_without_gaps(spark):
    names = sorted(f"name {number}" for number in range(300)) + ["Ａ", "\U0001f3ac"]
    df = create_literal_df(spark, [(name,) for name in reversed(names)], "name string")
    with session_settings(spark, NO_COALESCING):
        assert_same_rows(
            with_row_number(df, ["name"], "n"),
            [(name, n) for n, name in enumerate(names, start=1)],
        )


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(1)
    groups = {
        size: [rng.choice([0, 3, 90, 91, 5000]) for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 101)
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    actual_df = exact_quantiles(
        create_literal_df(spark, rows, "k int, v long"),
        ["k"],
        "v",
        {"a": 0.0, "b": 0.25, "c": 1.0},
    )
    assert_same_rows(
        actual_df,
        [
            (key, *np.quantile(values, [0, 0.25, 1]).tolist())
            for key, values in groups.items()
        ],
    )


def test_sample_one_per_key_is_uniform_over_distinct_rows_and_ignores_partitioning(
    spark,
):
    candidates_df = spark.range(2000).select(
        "id", explode(lit(["drama"] * 5 + ["comedy"])).alias("kind")
    )
    sample = collect_rows(sample_one_per_key(candidates_df, ["id"]))
    assert Counter(kind for _, kind in sample)["comedy"] == pytest.approx(1000, abs=80)
    assert_same_rows(sample_one_per_key(candidates_df.repartition(5), ["id"]), sample)
    assert sorted(
        collect_rows(sample_one_per_key(candidates_df, ["id"], seed=1))
    ) != sorted(sample)


def test_random_ranks_form_same_permutation_with_and_without_slicing(spark, skewed):
    unsliced_rows = collect_rows(with_random_rank(skewed, ["k"]))
    counts = Counter(key for key, _ in SKEWED_ROWS)
    assert_same_rows(
        [(k, size, rn) for k, _, size, rn in unsliced_rows],
        [(k, n, i + 1) for k, n in counts.items() for i in range(n)],
    )
    with session_settings(spark, {ROWS_PER_TASK: 16, **NO_COALESCING}):
        assert_same_rows(with_random_rank(skewed, ["k"]), unsliced_rows)
        assert (
            largest_partition_fraction(
                with_random_rank(skewed.filter("k = 1"), ["k"]).filter("rn > 0")
            )
            < 0.3
        )


def test_sample_per_key_is_deterministic_and_weights_sum_to_row_count(skewed):
    sample = collect_rows(sample_per_key(skewed, ["k"], 5))
    assert Counter(key for key, *_ in sample) == {
        key: min(n, 5) for key, n in Counter(k for k, _ in SKEWED_ROWS).items()
    }
    assert sum(weight for *_, weight in sample) == pytest.approx(len(SKEWED_ROWS))
    assert_same_rows(sample_per_key(skewed.repartition(3), ["k"], 5), sample)
    assert "WindowGroupLimit" in physical_plan(sample_per_key(skewed, ["k"], 5))

from itertools import product

import pytest

from reelmart.analytics import jobs
from reelmart.analytics.people import director_actor_partnerships
from reelmart.operators.pairs import find_cooccurrences
from tests.helpers import simulate_large_tables, assert_same_rows, film, physical_plan


def test_skips_per_actor_counts_when_each_film_has_one_director(spark, shuffled):
    directors_df = spark.range(100).selectExpr(
        "id", "concat('Director ', id div 4) AS name", "float(3) AS rating"
    )
    credits_df = spark.range(20_000).selectExpr(
        "id % 100 AS id", "concat('Actor ', id div 100) AS name"
    )
    rows, metrics = shuffled(
        lambda: director_actor_partnerships(directors_df, credits_df)
    )
    assert_same_rows(
        rows,
        [
            (f"Director {d}", f"Actor {a}", 4, 1.0, 3.0)
            for d, a in product(range(25), range(200))
        ],
    )
    assert metrics["read"] < 3.2 * 20_000 and metrics["records"] < 2.2 * 20_000


def test_infrequent_members_are_pruned_when_join_would_fan_out(spark):
    left_df = spark.range(150).selectExpr("id % 3 AS g", "-1 - id div 3 AS m")
    right_df = spark.range(300).selectExpr("id % 3 AS g", "if(id < 3, 0, id) AS m")
    pairs_df = find_cooccurrences(left_df, right_df, "g", "m", 3).select(
        "g", "member_a", "member_b"
    )
    assert_same_rows(pairs_df, product(range(3), range(-50, 0), [0]))


def test_unmatched_hot_group_is_filtered_before_pair_join(spark, large):
    left_df = spark.range(2).selectExpr("id AS g", "-1L AS m")
    right_df = spark.range(100).selectExpr(
        "least(id, 2) AS g", "if(id < 2, 0, id) AS m"
    )
    pairs_df = find_cooccurrences(left_df, right_df, "g", "m", 2).select(
        "g", "member_a", "member_b"
    )
    assert "LeftAnti" in physical_plan(pairs_df)
    assert_same_rows(pairs_df, [(0, -1, 0), (1, -1, 0)])


@pytest.mark.parametrize(
    ("min_films", "expected"),
    [
        (
            1,
            [
                ("Di", "Ann", 3, 0.5, 2.0),
                ("Di", "Bob", 1, 1 / 6, None),
                ("Ed", "Ann", 1, 1.0, None),
            ],
        ),
        (3, [("Di", "Ann", 3, 0.5, 2.0)]),
    ],
)
def test_partnerships_ignore_duplicates_missing_values_and_reused_ids(
    spark, catalogue, min_films, expected
):
    data = catalogue(
        movies=[film(1, rating=2.0), *map(film, [2, 3, 4, 5, 6, 7, 8, 8, None])],
        crew=[
            *product([1, 1, 2, 3, 4, 5, 6, 8, None], ["Director"], ["Di", "", None]),
            (7, "Director", "Ed"),
        ],
        actors=[
            *product([1, 2, 3, 3, 7, 8, None], ["Ann", "", None]),
            (1, "Di"),
            *[(2, "Bob")] * 3,
        ],
    )
    with simulate_large_tables(spark):
        assert_same_rows(
            jobs.director_actor_partnerships(spark, data, min_films), expected
        )


def test_empty_catalogue_returns_no_partnerships(spark, catalogue):
    assert_same_rows(jobs.director_actor_partnerships(spark, catalogue()), [])

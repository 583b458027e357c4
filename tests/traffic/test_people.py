import random

from reelmart.learning.identities import resolve_people
from reelmart.operators.joins import find_hot_keys
from reelmart.operators.rows import create_literal_df
from reelmart.runtime.scratch import materialize
from tests.helpers import simulate_large_tables, assert_same_rows, collect_rows


def test_resolve_people_does_not_shuffle_colleague_pairs(spark, shuffled):
    credits = spark.range(600).selectExpr(
        "id % 3 AS id", "concat('Actor ', id div 3) AS name"
    )
    rows, shuffle_metrics = shuffled(
        lambda: resolve_people(credits, spark.range(3).selectExpr("id", "2000 AS date"))
    )
    assert (
        len(rows) == 600
        and len({row[2] for row in rows}) == 200
        and {row[4] for row in rows} == {"colleagues"}
    )
    assert shuffle_metrics["records"] < 20 * 600


def test_splitting_name_groups_does_not_change_resolved_people(spark):
    rng = random.Random(5)
    years = [
        (film_id, rng.choice([None, *range(1900, 2020, 9)])) for film_id in range(90)
    ]
    rows = [
        (rng.randrange(95), rng.choice(["Ann Ash", "ANN  ASH", "ann ash"]))
        for _ in range(70)
    ]
    rows += [(rng.randrange(95), f"Actor {rng.randrange(50)}") for _ in range(110)]
    credits = create_literal_df(spark, rows, "id long, name string")
    films = create_literal_df(spark, years, "id long, date int")
    expected = collect_rows(resolve_people(credits, films, max_silence=5))
    assert {row[-1] for row in expected if row[1] == "ann ash"} == {
        "colleagues",
        "era",
        "name",
    }
    with simulate_large_tables(spark):
        assert_same_rows(resolve_people(credits, films, max_silence=5), expected)


def test_hot_keys_are_found_without_shuffling_the_other_keys(spark, shuffled):
    keys = materialize(
        spark.range(0, 300_001, 1, 1).selectExpr(
            "md5(string(least(id, 200000))) AS key"
        )
    )
    rows, shuffle_metrics = shuffled(lambda: find_hot_keys(keys, ["key"]))
    assert [n_tasks for _, n_tasks in rows] == [2] and shuffle_metrics[
        "records"
    ] < 50_000

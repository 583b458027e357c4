import pytest

from reelmart.operators import joins
from reelmart.operators.rows import create_literal_df
from reelmart.quality.merging import remap_child_tables, resolve_surviving_ids
from tests.helpers import assert_same_rows, physical_plan


def test_child_rows_are_shuffled_once(spark, shuffled):
    id_mapping_df = spark.range(100).selectExpr(
        "id", "if(id = 1, 0, id) AS surviving_id"
    )
    actors_df = spark.range(20_200).selectExpr(
        "id % 101 AS id", "string(id div 101) AS name"
    )
    rows, metrics = shuffled(
        lambda: remap_child_tables({"actors": actors_df}, id_mapping_df)["actors"]
    )
    assert_same_rows(
        rows,
        [
            (film_id, str(n))
            for film_id in range(100)
            if film_id != 1
            for n in range(200)
        ],
    )
    assert metrics["records"] < 1.5 * 20_200


@pytest.mark.parametrize("n_orphans", [0, 110_000])
def test_child_rows_are_scanned_once_to_count_and_once_to_remap(
    spark, shuffled, n_orphans
):
    id_mapping_df = spark.range(100).selectExpr(
        "id", "if(id = 1, 0, id) AS surviving_id"
    )
    actors_df = spark.range(-n_orphans, 20_000).selectExpr(
        "if(id < 0, -1, id % 100) AS id", "string(id div 100) AS name"
    )
    rows, metrics = shuffled(
        lambda: remap_child_tables({"actors": actors_df}, id_mapping_df)["actors"]
    )
    assert_same_rows(
        rows,
        [
            (film_id, str(n))
            for film_id in range(100)
            if film_id != 1
            for n in range(200)
        ],
    )
    assert (
        metrics["read"] < 2.1 * (20_000 + n_orphans)
        and metrics["records"] < 1.5 * 20_000
    )


def test_actors_are_scanned_once_when_few_films_share_a_title(spark, shuffled):
    films_df = spark.range(100).selectExpr(
        "id", "2000 AS date", "string(greatest(id, 1)) AS name"
    )
    actors_df = spark.range(20_000).selectExpr(
        "id % 100 AS id", "string(id div 100) AS name"
    )
    rows, metrics = shuffled(lambda: resolve_surviving_ids(films_df, actors_df))
    assert_same_rows(
        rows, [(film_id, 0 if film_id == 1 else film_id) for film_id in range(100)]
    )
    assert metrics["read"] < 1.5 * 20_000


@pytest.mark.parametrize("max_broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_only_tables_with_hot_film_ids_are_salted(
    spark, large, monkeypatch, max_broadcast_bytes
):
    """In `actors`, id 0 is a hot key only after ten films merge. In `genres`, the hot keys are null and an orphan id."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    id_mapping_df = spark.range(12).selectExpr(
        "id", "if(id < 10, 0, id) AS surviving_id"
    )
    rows_by_table = {
        "actors": [
            (film_id, name)
            for film_id in range(11)
            for name in ("Ann", "Ann", "", None)
        ]
        + [(99, "Lost")] * 40,
        "genres": [(1, None), (2, None), (11, "Drama"), (98, "Lost")]
        + [(99, "Lost"), (None, "Lost")] * 40,
        "themes": [],
    }
    child_tables = {
        name: create_literal_df(spark, rows, "id long, value string")
        for name, rows in rows_by_table.items()
    }
    remapped_tables = remap_child_tables(child_tables, id_mapping_df)
    assert_same_rows(
        remapped_tables["actors"],
        [(film_id, name) for film_id in (0, 10) for name in ("Ann", "", None)],
    )
    assert_same_rows(remapped_tables["genres"], [(0, None), (11, "Drama")])
    assert_same_rows(remapped_tables["themes"], [])
    for name in ("actors", "genres"):
        join_plan_line = next(
            line
            for line in physical_plan(remapped_tables[name]).splitlines()
            if "Inner" in line
        )
        assert ("_salt" in join_plan_line) == (name == "actors")

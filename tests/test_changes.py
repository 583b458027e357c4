from reelmart.changes.edits import film_history, monthly_batches
from reelmart.changes.sql import EDITED_MOVIES
from reelmart.changes.tables import FilmTable, YearlyMart
from reelmart.operators.rows import create_literal_df
from reelmart.runtime.session import session_settings
from reelmart.schemas import MOVIE_UPDATES, MOVIES
from reelmart.sources.tables import load
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    edit,
    film,
    utc_timestamp,
)


def make_edits_df(spark, *rows):
    return create_literal_df(spark, rows, MOVIE_UPDATES.schema)


def test_edits_are_batched_by_utc_arrival_month(spark):
    arrival_times = [
        "2023-12-31 23:59:59",
        "2024-01-01 00:00",
        "2024-01-31 23:59:59",
        "2024-02-01 00:00",
    ]
    edits_df = make_edits_df(
        spark,
        *[
            edit(update_id, 1, "2023-01-01", received_at)
            for update_id, received_at in enumerate(arrival_times)
        ]
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        assert [
            sorted(row.update_id for row in batch_df.collect())
            for batch_df in monthly_batches(edits_df).values()
        ] == [[0], [1, 2], [3]]


def test_applying_batches_is_order_independent_and_idempotent(
    spark, odd_data, warehouse
):
    march_df, april_df, may_df = monthly_batches(
        load(spark, odd_data, "movie_updates")
    ).values()
    for batch_df in (may_df, march_df, april_df, march_df):
        film_table = FilmTable(warehouse, "films")
        film_table.start_from(load(spark, odd_data, "movies"))
        film_table.apply(batch_df)
    assert film_table.table.last_change().count() == 0
    assert_matches_sql(film_table.read(), odd_data, EDITED_MOVIES)


def test_deleted_film_is_restored_by_newer_edit_but_not_by_stale_edit(spark, warehouse):
    film_table = FilmTable(warehouse, "films")
    film_table.apply(make_edits_df(spark, edit(2, 1, "2024-03-02", deleted=True)))
    film_table.apply(make_edits_df(spark, edit(1, 1, "2024-03-01", name="Late")))
    assert film_table.read().count() == 0
    film_table.apply(make_edits_df(spark, edit(3, 1, "2024-03-02", name="Back")))
    assert [row.name for row in film_table.read().collect()] == ["Back"]


def test_mart_writes_only_changed_years_and_recovers_from_failure_between_commits(
    spark, warehouse
):
    yearly_mart = YearlyMart(warehouse)
    movies = [
        film(1, 2000, 90),
        film(2, 2001, 80),
        film(3, 2002, 70),
        film(4, 2003),
        film(4, 2003),
    ]
    yearly_mart.start_from(create_literal_df(spark, movies, MOVIES.schema))

    year_edit = edit(1, 1, "2024-03-01", year=2001, minute=90)
    name_edit = edit(2, 3, "2024-03-01", year=2002, minute=70, name="New")
    yearly_mart.apply(make_edits_df(spark, year_edit, name_edit))
    assert {row.date for row in yearly_mart.mart.totals.last_change().collect()} == {
        2000,
        2001,
    }

    yearly_mart.films.apply(make_edits_df(spark, edit(3, 4, "2024-04-01", year=2003)))
    restarted_mart = YearlyMart(warehouse)
    restarted_mart.apply(make_edits_df(spark, year_edit))
    assert_same_rows(
        restarted_mart.read(), [(2001, 2, 85.0), (2002, 1, 70.0), (2003, 1, None)]
    )
    spark.sql("DROP VIEW live.yearly_mart")
    warehouse.attach_all()
    assert_same_rows(spark.table("live.yearly_mart"), restarted_mart.read())


def test_history_creates_version_only_when_tracked_columns_change(spark):
    edits_df = make_edits_df(
        spark,
        edit(1, 1, "2024-03-01", name="A"),
        edit(2, 1, "2024-03-02", name="A", rating=4.0),
        edit(3, 1, "2024-03-03", name="Overruled"),
        edit(4, 1, "2024-03-03", name=None),
        edit(5, 1, "2024-03-04", deleted=True),
        edit(6, 1, "2024-03-05", deleted=True, name="Ignored"),
        edit(7, 1, "2024-03-06", name=None),
    )
    assert_same_rows(
        film_history(edits_df).select("version_no", "name", "valid_from", "valid_to"),
        [
            (1, "A", utc_timestamp("2024-03-01"), utc_timestamp("2024-03-03")),
            (2, None, utc_timestamp("2024-03-03"), utc_timestamp("2024-03-04")),
            (3, None, utc_timestamp("2024-03-06"), None),
        ],
    )

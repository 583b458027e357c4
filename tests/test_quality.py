import pytest
from pyspark.sql.functions import col

from reelmart.models import marts
from reelmart.models.catalogue import Catalogue
from reelmart.models.staging import join_distinct_labels
from reelmart.operators.rows import create_literal_df
from reelmart.quality import jobs
from reelmart.quality.checks import (
    NOT_NULL,
    UNIQUE,
    UNIQUE_COMBINATION,
    WARN,
    Check,
    run_checks_with_row_counts,
    not_null,
    run_checks,
    unique,
    unique_combination,
)
from reelmart.quality.integrity import ReconciliationError, reconcile_marts
from reelmart.quality.repairs import suggest_theme_mappings
from tests.deliveries import source_files
from tests.helpers import assert_same_rows, film, physical_plan


@pytest.fixture
def faulty(spark):
    return create_literal_df(
        spark,
        [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "c"), (None, "c")],
        "id int, kind string",
    )


def test_each_check_type_returns_its_violations(faulty):
    assert_same_rows(not_null(faulty, "id"), [(None, "c"), (None, "c")])
    assert_same_rows(unique(faulty, "id"), [(1, 3)])
    assert_same_rows(
        unique_combination(faulty, ["id", "kind"]), [(1, "a", 2), (None, "c", 2)]
    )


def test_failed_check_reports_severity_as_status(faulty):
    checks = [
        Check("t", NOT_NULL, ("id",)),
        Check("t", NOT_NULL, ("kind",)),
        Check("t", UNIQUE, ("id",), WARN),
        Check("t", UNIQUE_COMBINATION, ("id", "kind")),
        Check("empty", UNIQUE, ("id",)),
    ]
    assert_same_rows(
        run_checks({"t": faulty, "empty": faulty.limit(0)}, checks),
        [
            ("t", "not_null", "id", "error", 2, "error"),
            ("t", "not_null", "kind", "error", 0, "pass"),
            ("t", "unique", "id", "warn", 1, "warn"),
            ("t", "unique_combination", "id,kind", "error", 2, "error"),
            ("empty", "unique", "id", "error", 0, "pass"),
        ],
    )


def test_only_full_scan_checks_report_row_counts(faulty):
    tables = {"keyed": faulty, "empty": faulty.limit(0), "filtered": faulty}
    checks = [
        Check("keyed", UNIQUE, ("id",)),
        Check("empty", UNIQUE, ("id",)),
        Check("filtered", NOT_NULL, ("id",)),
    ]
    row_counts_df = run_checks_with_row_counts(tables, checks).select(
        "table_name", "n_rows"
    )
    assert_same_rows(row_counts_df, [("keyed", 6), ("empty", 0), ("filtered", None)])


def test_checks_on_same_key_share_one_scan(spark, small_data):
    checks = [Check("movies", NOT_NULL, ("id",)), Check("movies", UNIQUE, ("id",))]
    assert (
        physical_plan(
            run_checks({"movies": Catalogue(spark, small_data)["movies"]}, checks)
        ).count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ("sorted", ("id",)),
        (UNIQUE, ("a", "b")),
        (NOT_NULL, ()),
        (UNIQUE, ("a",), "fatal"),
    ],
)
def test_invalid_check_definition_raises_value_error(arguments):
    with pytest.raises(ValueError):
        Check("t", *arguments)


@pytest.mark.parametrize("column", ["cnt_movies", "total_length_min", "date"])
def test_reconciliation_fails_on_mart_mismatch(spark, catalogue, column):
    tables = Catalogue(spark, catalogue(movies=[film(1, 2020, 90), film(2, 2020, 100)]))
    yearly_df = marts.movies_by_year(tables.films("date", "minute"))
    mismatched_df = tables.year_theme_mart().withColumn(column, col(column) + 1)
    with pytest.raises(ReconciliationError, match='"date":2020'):
        reconcile_marts(
            tables["movies"], yearly_df, mismatched_df, marts.DEFAULT_MAX_YEAR
        )


def test_revised_lookup_moves_films_between_groups(spark, catalogue):
    data = catalogue(
        themes=[
            (1, "grief"),
            (1, "feuds"),
            (2, "feuds"),
            (2, "feuds"),
            (3, "heists"),
            (4, None),
            (None, "grief"),
        ],
        theme_groups=[("grief", "Drama"), ("feuds", "Drama"), ("unused", "Idle")],
        source_files=source_files(
            (
                "theme_groups.csv",
                b"THEME,THEME_GROUP\ngrief,Drama\nfeuds,Crime\nheists,Crime\n",
            )
        ),
    )
    expected = [("Drama", 2, 1, 0, 1), ("Crime", 0, 3, 3, 0), ("Other", 2, 1, 0, 1)]
    assert_same_rows(jobs.lookup_revision_impact(spark, data), expected)


def test_suggest_theme_mappings_recovers_held_out_mappings(spark, medium_data):
    tables = Catalogue(spark, medium_data)
    held_out = dict(tables["theme_groups"].orderBy("theme").collect()[::5])
    lookup_df = tables["theme_groups"].filter(~col("theme").isin(*held_out))
    suggestions = suggest_theme_mappings(
        join_distinct_labels(tables.films(), tables["themes"], "theme"), lookup_df
    ).collect()
    n_correct = sum(
        row.suggested_group == held_out[row.theme]
        for row in suggestions
        if row.theme in held_out
    )
    assert n_correct > 0.8 * len(held_out)


def test_quarantined_and_deduplicated_rows_are_written_with_all_columns(
    spark, catalogue
):
    data = catalogue(
        crew=[(None, "Editor", "Ann"), (None, "Editor", "Ann"), (1, "Editor", None)]
    )
    jobs.null_id_rows(spark, data)
    assert_same_rows(
        spark.table("quarantine.crew_null_ids"), [(None, "Editor", "Ann")] * 2
    )
    report_df = jobs.dedupe_child_tables(spark, data).filter(
        "table_name IN ('crew', 'genres')"
    )
    assert_same_rows(report_df, [("crew", 3, 2, 1, 2), ("genres", 0, 0, 0, 0)])
    assert_same_rows(
        spark.table("staged.crew"), [(None, "Editor", "Ann"), (1, "Editor", None)]
    )

"""The invalid source files in these tests are synthetic and deliberately corrupted."""

import math
import time
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from reelmart.models.catalogue import Catalogue
from reelmart.models.sql import MOVIES_BY_YEAR_THEME
from reelmart.operators.rows import create_literal_df
from reelmart.plans import jobs
from reelmart.plans.build import (
    run_archive_pipeline,
    build_models,
    build_data_dictionary,
)
from reelmart.plans.ingest import InvalidExportError, ingest_archives, ingest_csv_folder
from reelmart.plans.layout import read_id_range
from reelmart.plans.publish import (
    load_by_name,
    write_audit_publish,
    publish_lake,
    register_lake,
)
from reelmart.plans.resume import BuildStep, plan_mart_steps, run_steps
from reelmart.quality.checks import UNIQUE, Check
from reelmart.quality.sql import TABLE_DESCRIPTIONS
from reelmart.runtime.files import SharedPath
from reelmart.schemas import ACTORS, MANIFEST
from reelmart.sinks.lake import hold_lake, write_lake
from reelmart.sinks.lease import RunActiveError, RunLease
from reelmart.sinks.warehouse import RAW, Warehouse
from reelmart.sources.tables import load, table_path
from tests.deliveries import (
    archive_bytes,
    csv_bytes,
    land,
    source_files,
    parse_valid_archives,
)
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    film,
    collect_rows,
    run_sql,
)
from tests.odd_rows import generate_edge_case_tables
from tests.worked_example import MOVIES, THEME_GROUPS, THEMES, YEAR_THEME_MART


def test_invalid_archive_is_rejected_entirely_with_reason(spark, tmp_path):
    archives = {
        "1-archive.zip": archive_bytes(
            {"backup/movies.csv": b"stale"}, actors=[(1, "Ann"), (1, "Ann"), (None, "")]
        ),
        "2-archive.zip": archive_bytes(
            {"crew.csv": None, "genres.csv": b"ID,genre\n"}, actors=[(2, "Bob")]
        ),
        "3-archive.zip": archive_bytes(
            actors=[(3, "Cy")], movies=[film(3, minute=90.5)]
        ),
        "4-archive.zip": b"this is not an archive at all",
    }
    report = ingest_archives(
        spark, land(tmp_path / "landing", archives), str(tmp_path / "lake")
    )
    assert_same_rows(
        report.rejected.select("file_id", "reason"),
        [
            (2, "crew.csv: missing; genres.csv: bad_header"),
            (3, "movies.csv: bad_records"),
            (4, "unreadable"),
        ],
    )
    with pytest.raises(InvalidExportError, match="no sound archive"):
        ingest_archives(spark, land(tmp_path / "nothing", {}), str(tmp_path / "lake"))
    assert_same_rows(
        load(spark, f"{tmp_path}/lake/raw", "actors"),
        [(1, "Ann"), (1, "Ann"), (None, "")],
    )
    assert report.row_counts == {
        spec.name: 3 if spec is ACTORS else 0 for spec in MANIFEST
    }
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/lake/reports/row_counts.parquet"),
        report.row_counts.items(),
    )


def test_dry_run_reports_invalid_archives(spark, catalogue):
    contents = [archive_bytes(), archive_bytes({"crew.csv": b""}), archive_bytes()[:-1]]
    data = catalogue(
        source_files=source_files(*[("archive.zip", content) for content in contents])
    )
    assert_same_rows(
        jobs.rejected_archives(spark, data),
        [(2, "crew.csv: bad_header"), (3, "unreadable")],
    )


def test_lake_and_mart_match_archives_parsed_in_python(spark, medium_data, catalogue):
    lookup_rows = collect_rows(run_sql(medium_data, "FROM theme_groups"))
    expected = catalogue(**parse_valid_archives(medium_data), theme_groups=lookup_rows)
    assert_matches_sql(
        jobs.ingest_archives_to_lake(spark, medium_data), expected, TABLE_DESCRIPTIONS
    )
    assert_matches_sql(
        jobs.archive_to_marts(spark, medium_data), expected, MOVIES_BY_YEAR_THEME
    )
    assert spark.table("audit.check_report").count() == 17


def test_null_film_id_in_archive_blocks_mart(spark, catalogue):
    files = source_files(
        ("archive.zip", archive_bytes(movies=[*MOVIES, film(None)], themes=THEMES))
    )
    mart_df = jobs.archive_to_marts(
        spark, catalogue(source_files=files, theme_groups=THEME_GROUPS)
    )
    assert mart_df.columns[:2] == ["date", "theme"] and mart_df.count() == 0


def test_csv_export_round_trips_and_invalid_export_leaves_lake_unchanged(
    spark, tmp_path
):
    def to_csv_value(value):
        return "NaN" if isinstance(value, float) and math.isnan(value) else value

    tables = generate_edge_case_tables()
    lake = str(tmp_path / "lake")
    files = {
        s.csv_name: csv_bytes(s, [map(to_csv_value, row) for row in tables[s.name]])
        for s in MANIFEST
        if s is not ACTORS
    }
    with pytest.raises(InvalidExportError, match="no CSV file for actors"):
        ingest_csv_folder(spark, land(tmp_path / "csv", files), lake)

    part_files = {
        f"actors.csv/part-{n}.csv": csv_bytes(ACTORS, tables["actors"][n::2])
        for n in range(2)
    }
    row_counts = ingest_csv_folder(spark, land(tmp_path / "csv", part_files), lake)
    assert row_counts == {spec.name: len(tables[spec.name]) for spec in MANIFEST}

    with pytest.raises(InvalidExportError, match="themes.csv is invalid: bad_records"):
        ingest_csv_folder(
            spark, land(tmp_path / "csv", {"themes.csv": b"id,theme\nx,y\n"}), lake
        )
    for spec in MANIFEST:
        expected_df = (
            create_literal_df(spark, tables[spec.name], spec.schema)
            .fillna("")
            .replace(math.nan, None)
        )
        assert_same_rows(load(spark, f"{lake}/raw", spec.name), expected_df)


def test_register_lake_discovers_tables_and_refreshes_on_rerun(
    spark, warehouse, tmp_path
):
    spark.range(2).write.parquet(f"{tmp_path}/raw/awards.parquet")
    spark.range(1).write.parquet(f"{tmp_path}/raw/box-office.parquet")
    land(tmp_path / "raw", {"notes.txt": b"not a table", "_draft.parquet": b"hidden"})
    assert list(register_lake(warehouse, f"{tmp_path}/raw")) == [
        "awards_parquet",
        "box_office_parquet",
    ]
    spark.range(3).withColumn("prize", lit("gold")).write.mode("overwrite").parquet(
        f"{tmp_path}/raw/awards.parquet"
    )
    register_lake(warehouse, f"{tmp_path}/raw")
    assert_same_rows(
        spark.table("lake.awards_parquet"), [(n, "gold") for n in range(3)]
    )


def test_failed_audit_quarantines_candidate_and_keeps_published_table(spark, warehouse):
    def try_publish(*rows):
        return (
            write_audit_publish(
                warehouse, {"actors": create_literal_df(spark, rows, ACTORS.schema)}
            )
            .first()
            .status
        )

    assert try_publish((1, "Ann")) == "published"
    assert try_publish((2, "Bob"), (None, "Cy")) == "held"
    assert_same_rows(spark.table("raw.actors"), [(1, "Ann")])
    assert_same_rows(
        spark.table("quarantine.raw_actors_held"), [(2, "Bob"), (None, "Cy")]
    )
    assert try_publish((3, "Di")) == "published"
    assert_same_rows(spark.table("raw.actors"), [(3, "Di")])
    assert not spark.catalog.tableExists("quarantine.raw_actors_held")


def test_source_check_error_skips_only_downstream_models(spark, catalogue):
    data = catalogue(
        movies=MOVIES,
        themes=[*THEMES, (None, "grief")],
        actors=[(None, "Ann")],
        theme_groups=THEME_GROUPS,
    )
    built_df = (
        jobs.build_warehouse(spark, data)
        .filter("status = 'built'")
        .select("model", "n_rows")
    )
    assert_same_rows(
        built_df, [("theme_groups", 3), ("stg_movies", 6), ("movies_by_year", 3)]
    )
    status_counts_df = spark.table("audit.check_report").groupBy("status").count()
    assert_same_rows(
        status_counts_df, [("pass", 9), ("warn", 1), ("error", 2), ("skipped", 5)]
    )


def test_model_check_error_blocks_downstream_models(spark, warehouse, catalogue):
    data = catalogue(
        movies=MOVIES, themes=THEMES, theme_groups=[*THEME_GROUPS, ("grief", "Twice")]
    )
    for spec in MANIFEST:
        warehouse.link_table(spec.name, RAW, table_path(data, spec.name), spec.schema)
    report = build_models(
        warehouse,
        load(spark, data, "theme_groups"),
        checks=[Check("theme_groups", UNIQUE, ("theme",))],
    )
    assert (report.n_errors, set(report.built)) == (
        1,
        {"theme_groups", "stg_movies", "stg_themes", "movies_by_year"},
    )
    assert report.counted == {"theme_groups": 4}


def test_interrupted_build_resumes_without_rewriting_completed_tables(
    spark, catalogue, tmp_path
):
    data = catalogue(movies=MOVIES, themes=THEMES, theme_groups=THEME_GROUPS)
    root = tmp_path / "warehouse"
    *earlier_steps, last_step = plan_mart_steps(Catalogue(spark, data))
    failing_date_col = when(col("date") < 2024, col("date")).otherwise(
        raise_error("power cut")
    )
    failing_step = replace(
        last_step,
        rows=lambda upstream: last_step.rows(upstream).withColumn(
            "date", failing_date_col
        ),
    )
    with pytest.raises(PySparkException, match="power cut"):
        run_steps(Warehouse(spark, str(root)), [*earlier_steps, failing_step])
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(root)).attach(last_step.name, last_step.layer)

    mtimes_before = {
        path: path.stat().st_mtime_ns for path in root.glob("*/*/*/*.parquet")
    }
    report_df = jobs.resumable_build(spark, data, str(root))
    assert sorted(row.finished_in_run for row in report_df.collect()) == [1, 1, 1, 1, 2]
    assert {path: path.stat().st_mtime_ns for path in mtimes_before} == mtimes_before
    assert_same_rows(spark.table("main.movies_by_year_theme"), YEAR_THEME_MART)


def test_rerun_after_completed_build_rebuilds_all_steps(spark, warehouse):
    steps = [BuildStep("numbers", "main", lambda _: spark.range(3))]
    assert [collect_rows(run_steps(warehouse, steps)) for _ in range(2)] == [
        [("main.numbers", run, 3)] for run in (1, 2)
    ]


def test_lease_auto_renews_and_blocks_concurrent_runs(spark, tmp_path):
    with RunLease(spark, str(tmp_path), seconds=3):
        time.sleep(3.5)
        with pytest.raises(RunActiveError, match="run 1 holds"):
            RunLease(spark, str(tmp_path))
    assert RunLease(spark, str(tmp_path)).run == 2


def test_stale_lease_expires_and_cannot_be_renewed_after_takeover(spark, tmp_path):
    stale_lease = RunLease(spark, str(tmp_path), seconds=0.2)
    stale_lease.renew()
    time.sleep(0.3)
    with RunLease(spark, str(tmp_path)) as new_lease:
        assert (new_lease.run, new_lease.first_run) == (2, 1)
        with pytest.raises(RunActiveError, match="has lost"):
            stale_lease.renew()


def test_entry_points_raise_when_target_is_locked_by_another_run(
    spark, warehouse, tmp_path
):
    lake = str(tmp_path / "lake")
    dummy_df = spark.range(0)
    shared_calls = [
        lambda: run_archive_pipeline("unused", lake, warehouse, dummy_df),
        lambda: publish_lake(warehouse, lake),
    ]
    lake_calls = [
        lambda: ingest_archives(spark, "unused", lake),
        lambda: ingest_csv_folder(spark, "unused", lake),
    ]
    warehouse_calls = [
        lambda: build_models(warehouse, dummy_df),
        lambda: write_audit_publish(warehouse, {"actors": dummy_df}),
        lambda: load_by_name(warehouse, land(tmp_path / "landing", {})),
    ]
    for lock, entry_points in [
        (hold_lake(spark, lake), lake_calls),
        (warehouse.exclusively(), warehouse_calls),
    ]:
        with lock:
            for entry_point in shared_calls + entry_points:
                with pytest.raises(RunActiveError):
                    entry_point()


def test_write_lake_is_atomic_across_tables(spark, tmp_path, monkeypatch):
    def get_row_counts():
        return [
            spark.read.parquet(f"{tmp_path}/raw/{name}.parquet").count()
            for name in ("one", "two")
        ]

    write_lake({"one": spark.range(1), "two": spark.range(1)}, str(tmp_path))
    with pytest.raises(PySparkException, match="disk full"):
        failing_df = spark.range(2).selectExpr("int(raise_error('disk full')) AS id")
        write_lake({"one": spark.range(2), "two": failing_df}, str(tmp_path))
    assert get_row_counts() == [1, 1]

    def move_or_fail(source, target, original_move=SharedPath.move):
        if "raw/two" in str(target):
            raise OSError("power cut")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(SharedPath, "move", move_or_fail)
        write_lake({"one": spark.range(3), "two": spark.range(3)}, str(tmp_path))
    with hold_lake(spark, str(tmp_path)):
        assert get_row_counts() == [3, 3]


def test_blocked_rerun_preserves_marts_and_never_exposes_invalid_rows(
    spark, warehouse, tmp_path
):
    view_exists_history = []

    def run_pipeline(movies):
        landing_dir = land(
            tmp_path / "landing",
            {"archive.zip": archive_bytes(movies=movies, themes=THEMES)},
        )
        lookup_df = create_literal_df(
            spark, THEME_GROUPS, "theme string, theme_group string"
        )

        def record_view_exists(step):
            view_exists_history.append(spark.catalog.tableExists("staged.stg_movies"))

        return run_archive_pipeline(
            landing_dir,
            str(tmp_path / "lake"),
            warehouse,
            lookup_df,
            on_step=record_view_exists,
        )[1]

    run_pipeline(MOVIES)
    data_dictionary = collect_rows(build_data_dictionary(spark))
    report = run_pipeline([film(1), film(None)])
    assert set(report.built) == {
        "theme_groups",
        "stg_themes",
        "stg_theme_singles",
    } and view_exists_history[-2:] == [True, False]
    Warehouse(spark, warehouse.root).attach_all()
    assert not spark.catalog.tableExists("staged.stg_movies")
    assert_same_rows(spark.table("main.movies_by_year_theme"), YEAR_THEME_MART)
    assert {
        row.status
        for row in report.checks.filter("table_name = 'stg_movies'").collect()
    } == {"skipped"}

    assert (
        run_pipeline([film(1)]).n_errors == 0
        and spark.table("staged.stg_movies").count() == 1
    )
    assert collect_rows(build_data_dictionary(spark)) == data_dictionary


def test_table_and_column_descriptions_are_complete_and_restored_on_attach(
    spark, catalogue, tmp_path
):
    rows = jobs.document_warehouse(
        spark, catalogue(movies=[film(None)]), str(tmp_path / "out")
    ).collect()
    descriptions = {
        (row.table_name, row.column_name): row.column_description for row in rows
    }
    assert (
        len(descriptions) == 49
        and all(descriptions.values())
        and len({row.table_description for row in rows}) == 15
    )
    assert {row.table_name for row in rows if row.kind == "view"} == {
        "stg_movies",
        "stg_themes",
        "stg_theme_singles",
    }
    for column, other_table in [
        ("date", "releases"),
        ("rating", "releases"),
        ("name", "actors"),
    ]:
        assert descriptions["movies", column] != descriptions[other_table, column]
    assert (
        descriptions["stg_themes", "theme"]
        != descriptions["stg_theme_singles", "theme"]
    )
    assert ("main", "movies_by_year", "table", "avg_length_min", 3, "double") in [
        row[:6] for row in rows
    ]

    for layer, name, kind in {row[:3] for row in rows}:
        spark.sql(f"DROP {kind} {layer}.{name}")
    Warehouse(spark, str(tmp_path / "out")).attach_all()
    assert build_data_dictionary(spark).collect() == rows


def test_sorted_lake_has_balanced_files_and_range_reads_prune_files(
    spark, catalogue, tmp_path
):
    actors = (
        [(key * 7 % 40, f"Actor {key}") for key in range(40)]
        + [(20, "Everywhere")] * 25
        + [(None, "")] * 3
    )
    file_stats_df = jobs.sort_lake_by_film(
        spark, catalogue(actors=actors), str(tmp_path / "lake"), max_rows_per_file=20
    )
    expected = [
        (1, 20, 3, 0, 16),
        (2, 20, 0, 17, 20),
        (3, 20, 0, 20, 31),
        (4, 8, 0, 32, 39),
    ]
    assert_same_rows(file_stats_df, [("actors", *row, 68) for row in expected])
    paths = sorted(tmp_path.glob("lake/raw/actors.parquet/*.parquet"))
    written_rows = [row for path in paths for row in collect_rows(pq.read_table(path))]
    assert [key for key, _ in written_rows] == [None] * 3 + sorted(
        key for key, _ in actors[:-3]
    )
    assert_same_rows(written_rows, actors)

    range_df = read_id_range(spark, str(tmp_path / "lake"), "actors", 31, 32)
    assert (
        sorted(row.id for row in range_df.collect()) == [31, 32]
        and len(range_df.inputFiles()) == 2
    )
    assert (
        read_id_range(spark, str(tmp_path / "lake"), "actors", 50, 60).inputFiles()
        == []
    )

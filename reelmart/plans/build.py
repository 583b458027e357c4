"""Build and validate the marts from the raw layer."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from reelmart.descriptions import DESCRIPTIONS
from reelmart.functions.randomness import DEFAULT_SEED
from reelmart.models import marts, views
from reelmart.operators.rows import create_literal_df, union_all
from reelmart.plans.ingest import IngestReport, ingest_archives
from reelmart.plans.publish import publish_lake
from reelmart.quality.checks import (
    ERROR,
    PASS,
    REPORT_SCHEMA,
    Check,
    run_checks_with_row_counts,
)
from reelmart.quality.profiles import row_counts
from reelmart.quality.suite import ALL_CHECKS
from reelmart.runtime.parallel import run_concurrently
from reelmart.schemas import MANIFEST
from reelmart.sinks.lake import LockedLake, hold_lake
from reelmart.sinks.warehouse import AUDIT, MAIN, RAW, STAGED, Warehouse

log = logging.getLogger(__name__)

TABLE, VIEW = "table", "view"
BUILT, SKIPPED = "built", "skipped"
INGESTED, PUBLISHED = "ingested", "published"


@dataclass(frozen=True)
class Model:
    """A warehouse table or view. `define` returns a DataFrame for a table or SQL for a view."""

    name: str
    layer: str
    kind: str
    inputs: tuple[str, ...]
    define: Callable[[], DataFrame | str]

    def build(self, warehouse: Warehouse) -> DataFrame:
        if self.kind == VIEW:
            return warehouse.materialize_view(
                self.name, self.define(), self.layer, self.inputs
            )
        return warehouse.materialize_table(self.define(), self.name, self.layer)


@dataclass(frozen=True)
class BuildReport:
    """Build results: all `models`, the `built` ones read back from the warehouse, and the persisted `checks` report.

    `counted` holds the row counts collected by the checks, which avoids recomputing a view just to count it.
    """

    models: Sequence[Model]
    built: Mapping[str, DataFrame]
    checks: DataFrame
    n_errors: int
    counted: Mapping[str, int]

    def summary(self) -> DataFrame:
        """Return one row per `model` with its `layer`, `kind`, `status` and, if it was built, `n_rows`."""
        spark = self.checks.sparkSession
        rows = [
            (m.name, m.layer, m.kind, BUILT if m.name in self.built else SKIPPED)
            for m in self.models
        ]
        models = create_literal_df(
            spark, rows, "model string, layer string, kind string, status string"
        )
        counts = create_literal_df(
            spark, self.counted.items(), "table_name string, n_rows bigint"
        )
        if tables_to_count := {
            name: table
            for name, table in self.built.items()
            if name not in self.counted
        }:
            counts = union_all([counts, row_counts(tables_to_count)])
        return models.join(
            counts.withColumnRenamed("table_name", "model"), "model", "left"
        )


def build_models(
    warehouse: Warehouse,
    theme_groups: DataFrame,
    max_year: int = marts.DEFAULT_MAX_YEAR,
    seed: int = DEFAULT_SEED,
    checks: Sequence[Check] = ALL_CHECKS,
) -> BuildReport:
    """Build the lookup table, staged views and marts from the catalog's `raw` tables, validating each step.

    A table that fails an error-level check blocks all downstream models. A blocked mart keeps its last valid data; a
    blocked view is dropped from the catalog because it would expose the failing rows. Warnings are non-blocking. Check
    results are written to `audit.check_report`.
    """
    with warehouse.exclusively() as locked_warehouse:
        return _run_build_steps(
            locked_warehouse,
            _plan_build_steps(locked_warehouse, theme_groups, max_year, seed),
            checks,
        )


def _run_build_steps(
    warehouse: Warehouse, steps: list[list[Model]], checks: Sequence[Check]
) -> BuildReport:
    spark = warehouse.spark
    results = _check(
        {spec.name: warehouse.read_table(spec.name, RAW) for spec in MANIFEST}, checks
    )
    built, skipped = {}, set()
    for step in steps:
        blocked_inputs = skipped | {
            row.table_name for row in results if row.status == ERROR
        }
        runnable = [model for model in step if blocked_inputs.isdisjoint(model.inputs)]
        skipped.update(model.name for model in step if model not in runnable)
        if runnable != step:
            warehouse.withdraw_views(blocked_inputs)
        step_outputs = dict(
            run_concurrently(
                spark, lambda model: (model.name, model.build(warehouse)), runnable
            )
        )
        results += _check(step_outputs, checks)
        built |= step_outputs

    skipped_rows = [
        (*check.labels, None, SKIPPED) for check in checks if check.table in skipped
    ]
    result_rows = [
        (r.table_name, r.check_name, r.column_names, r.severity, r.failures, r.status)
        for r in results
    ]
    report = create_literal_df(
        spark, [*result_rows, *skipped_rows], REPORT_SCHEMA
    ).coalesce(1)
    return BuildReport(
        models=[model for step in steps for model in step],
        built=built,
        checks=warehouse.materialize_table(report, "check_report", AUDIT),
        n_errors=sum(row.status == ERROR for row in results),
        counted={
            row.table_name: row.n_rows for row in results if row.n_rows is not None
        },
    )


def run_archive_pipeline(
    landing_dir: str,
    lake: str | LockedLake,
    warehouse: Warehouse,
    theme_groups: DataFrame,
    max_year: int = marts.DEFAULT_MAX_YEAR,
    seed: int = DEFAULT_SEED,
    on_step: Callable[[str], None] = log.info,
) -> tuple[IngestReport, BuildReport]:
    """Ingest the archives in `landing_dir`, register and publish the lake, then build and validate the models.

    Locks the lake and the warehouse for the whole run, or raises `RunActiveError` before modifying either. `on_step` is
    called with `INGESTED` and `PUBLISHED` as those steps complete, e.g. to start work that needs only the raw layer.
    """
    with warehouse.exclusively() as locked_warehouse, hold_lake(
        warehouse.spark, lake
    ) as locked_lake:
        ingest_report = ingest_archives(warehouse.spark, landing_dir, locked_lake)
        on_step(INGESTED)
        publish_lake(locked_warehouse, locked_lake)
        on_step(PUBLISHED)
        return ingest_report, build_models(
            locked_warehouse, theme_groups, max_year, seed
        )


def build_data_dictionary(spark: SparkSession) -> DataFrame:
    """Return catalog metadata for every column of the raw tables, staged models and marts."""
    rows = []
    for name in filter(spark.catalog.tableExists, DESCRIPTIONS):
        table = spark.catalog.getTable(name)
        table_info = (
            table.database,
            table.name,
            VIEW if table.tableType == "VIEW" else TABLE,
        )
        for position, (column, data_type, comment) in enumerate(
            spark.sql(f"DESCRIBE {name}").collect(), start=1
        ):
            rows.append(
                (*table_info, column, position, data_type, table.description, comment)
            )
    base_schema = "layer string, table_name string, kind string, column_name string, position int, data_type string"
    return create_literal_df(
        spark,
        rows,
        f"{base_schema}, table_description string, column_description string",
    )


def _plan_build_steps(
    warehouse: Warehouse, theme_groups: DataFrame, max_year: int, seed: int
) -> list[list[Model]]:
    """Return the models grouped into steps in dependency order. Models within a step are independent."""

    def define_theme_singles() -> str:
        return views.stg_theme_singles_view(
            "staged.stg_themes", "staged.theme_groups", seed
        )

    def define_by_year() -> DataFrame:
        return marts.movies_by_year(warehouse.read_table("stg_movies"))

    def define_by_year_theme() -> DataFrame:
        movies = warehouse.read_table("stg_movies")
        theme_singles = warehouse.read_table("stg_theme_singles")
        return marts.movies_by_year_theme(movies, theme_singles, max_year)

    return [
        [
            Model("theme_groups", STAGED, TABLE, (), lambda: theme_groups),
            Model(
                "stg_movies",
                STAGED,
                VIEW,
                ("movies",),
                lambda: views.stg_movies_view("raw.movies"),
            ),
            Model(
                "stg_themes",
                STAGED,
                VIEW,
                ("themes",),
                lambda: views.stg_themes_view("raw.themes"),
            ),
        ],
        [
            Model(
                "stg_theme_singles",
                STAGED,
                VIEW,
                ("stg_themes", "theme_groups"),
                define_theme_singles,
            ),
        ],
        [
            Model("movies_by_year", MAIN, TABLE, ("stg_movies",), define_by_year),
            Model(
                "movies_by_year_theme",
                MAIN,
                TABLE,
                ("stg_movies", "stg_theme_singles"),
                define_by_year_theme,
            ),
        ],
    ]


def _check(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> list[Row]:
    applicable_checks = [check for check in checks if check.table in tables]
    results = (
        run_checks_with_row_counts(tables, applicable_checks).collect()
        if applicable_checks
        else []
    )
    for row in results:
        if row.status != PASS:
            log.warning(
                "%s: %s(%s) of %s fails %d times",
                row.status,
                *row[1:3],
                row.table_name,
                row.failures,
            )
    return results

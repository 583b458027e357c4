"""Builds that can be interrupted at any point and resumed from persisted state."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelmart.functions.randomness import DEFAULT_SEED
from reelmart.models import marts, staging
from reelmart.models.catalogue import Catalogue
from reelmart.operators.rows import create_literal_df
from reelmart.quality.profiles import row_counts
from reelmart.sinks.lease import DEFAULT_LEASE_SECONDS
from reelmart.sinks.warehouse import MAIN, RAW, STAGED, Warehouse, table_name


@dataclass(frozen=True)
class BuildStep:
    """A step that builds one table. `rows` may read the output of earlier steps from the warehouse."""

    name: str
    layer: str
    rows: Callable[[Warehouse], DataFrame]


def plan_mart_steps(
    catalogue: Catalogue,
    max_year: int = marts.DEFAULT_MAX_YEAR,
    seed: int = DEFAULT_SEED,
) -> list[BuildStep]:
    """Return the steps that build both marts. The marts read catalogue snapshots, so a restart sees the same input."""

    def read_films(warehouse: Warehouse) -> DataFrame:
        return staging.stg_movies(warehouse.read_table("movies", RAW))

    def build_year_theme_mart(warehouse: Warehouse) -> DataFrame:
        themes = warehouse.read_table("themes", RAW)
        lookup = warehouse.read_table("theme_groups", STAGED)
        return marts.movies_by_year_theme(
            read_films(warehouse),
            staging.stg_theme_singles(themes, lookup, seed),
            max_year,
        )

    return [
        BuildStep("movies", RAW, lambda _: catalogue["movies"]),
        BuildStep("themes", RAW, lambda _: catalogue["themes"]),
        BuildStep("theme_groups", STAGED, lambda _: catalogue["theme_groups"]),
        BuildStep(
            "movies_by_year",
            MAIN,
            lambda warehouse: marts.movies_by_year(read_films(warehouse)),
        ),
        BuildStep("movies_by_year_theme", MAIN, build_year_theme_mart),
    ]


def run_steps(
    warehouse: Warehouse,
    steps: Sequence[BuildStep],
    lease_seconds: float = DEFAULT_LEASE_SECONDS,
) -> DataFrame:
    """Build the tables in order, and report each one's `finished_in_run` and `n_rows`.

    After an interrupted run, completed tables are skipped. After a successful run, all tables are rebuilt.
    The run number is recorded atomically with publishing a table, so the two are always consistent.
    """
    run_by_table, tables = {}, {}
    with warehouse.exclusively(lease_seconds) as locked_warehouse:
        lease = locked_warehouse.lease
        for step in steps:
            name = table_name(step.name, step.layer)
            run_by_table[name] = (warehouse.notes(step.name, step.layer) or {}).get(
                "run", 0
            )
            if run_by_table[name] >= lease.first_run:
                tables[name] = warehouse.attach(step.name, step.layer)
                continue
            candidate = warehouse.stage(step.rows(warehouse), step.name, step.layer)
            lease.renew()
            tables[name] = warehouse.publish(candidate, run=lease.run)
            run_by_table[name] = lease.run
    runs = create_literal_df(
        warehouse.spark, run_by_table.items(), "table_name string, finished_in_run int"
    )
    return runs.join(row_counts(tables), "table_name")

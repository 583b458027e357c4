"""Load the lake into the warehouse's raw layer. Every load is a full refresh, never an append."""

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Row

from reelmart.operators.rows import create_literal_df
from reelmart.quality.checks import ERROR, NOT_NULL, WARN, Check, run_checks
from reelmart.quality.profiles import row_counts
from reelmart.quality.suite import RAW_CHECKS
from reelmart.runtime.files import SharedPath
from reelmart.runtime.parallel import run_concurrently
from reelmart.schemas import MANIFEST, TableSpec
from reelmart.sinks.lake import LockedLake, hold_lake, raw_prefix
from reelmart.sinks.warehouse import LAKE, RAW, STAGED, Warehouse
from reelmart.sources.parquet_files import read_landed_table

HELD = "held"
PUBLISHED = "published"
PUBLISHED_WITH_WARNING = "published_with_warning"

Tables = dict[str, DataFrame]


def register_lake(
    warehouse: Warehouse, prefix: str, only: Collection[str] | None = None
) -> Tables:
    """Find every `<table>.parquet` under a prefix and register it in place as `lake.<table>_parquet`.

    Schemas are inferred from the files. Use `only` to select specific tables when the prefix is shared.
    Returns the tables keyed by catalog name. Registering again updates the existing entries.
    """
    spark = warehouse.spark
    folder = SharedPath(warehouse.spark, prefix)
    table_names = [
        match[1]
        for name in folder.child_names()
        if (match := re.fullmatch(r"([^._].*)\.parquet", name))
    ]

    def register_table(table: str) -> tuple[str, DataFrame]:
        name = re.sub(r"\W", "_", f"{table}.parquet", flags=re.ASCII)
        path = f"{folder}/{table}.parquet"
        return name, warehouse.link_table(
            name, LAKE, path, spark.read.parquet(path).schema
        )

    return dict(
        run_concurrently(
            spark,
            register_table,
            [table for table in table_names if only is None or table in only],
        )
    )


def list_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List each table's columns with their 1-based `position`, their `data_type` and the table's `n_rows`."""
    columns = [
        (name, field.name, position, field.dataType.simpleString())
        for name, df in tables.items()
        for position, field in enumerate(df.schema, start=1)
    ]
    counts = row_counts(tables)
    schema = "table_name string, column_name string, position int, data_type string"
    return create_literal_df(counts.sparkSession, columns, schema).join(
        counts, "table_name"
    )


def publish(warehouse: Warehouse, manifest: Sequence[TableSpec] = MANIFEST) -> Tables:
    """Refresh each `raw.<table>` from its registered lake table, applying the declared schema."""
    sources = {
        spec.name: warehouse.read_table(f"{spec.name}_parquet", LAKE).to(spec.schema)
        for spec in manifest
    }
    return _refresh_raw_tables(warehouse, sources)


def publish_lake(warehouse: Warehouse, lake: str | LockedLake) -> Tables:
    """Register and `publish` a lake, locking it and the warehouse so no concurrent load can modify it midway."""
    with warehouse.exclusively() as locked_warehouse, hold_lake(
        warehouse.spark, lake
    ) as locked_lake:
        register_lake(locked_warehouse, raw_prefix(locked_lake.root))
        return publish(locked_warehouse)


def load_by_name(
    warehouse: Warehouse, landing_dir: str, manifest: Sequence[TableSpec] = MANIFEST
) -> Tables:
    """Refresh each `raw.<table>` directly from the Parquet files in a landing directory, matching columns by name."""
    return _refresh_raw_tables(
        warehouse,
        {
            spec.name: read_landed_table(warehouse.spark, landing_dir, spec)
            for spec in manifest
        },
    )


def _refresh_raw_tables(warehouse: Warehouse, sources: Tables) -> Tables:
    """Replace all tables or none. Views on a table that fails its checks are dropped before they can expose it."""

    def drop_views_on_failed_tables(staged_tables: Tables) -> None:
        upstream_tables = warehouse.view_inputs(STAGED) & set(staged_tables)
        if blocking_checks := [
            check
            for check in RAW_CHECKS
            if check.table in upstream_tables and check.severity == ERROR
        ]:
            results = run_checks(staged_tables, blocking_checks).collect()
            warehouse.withdraw_views(
                {row.table_name for row in results if row.status == ERROR}
            )

    with warehouse.exclusively() as locked_warehouse:
        return locked_warehouse.replace_all(sources, RAW, drop_views_on_failed_tables)


def write_audit_publish(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    checks: Sequence[Check] = RAW_CHECKS,
) -> DataFrame:
    """Write, audit, then publish each raw table, and report its `n_rows`, `n_null_ids` and `status`.

    A candidate that fails an error-level check is quarantined: `raw.<table>` is left unchanged, or empty if it is new,
    and the candidate can be inspected as `quarantine.raw_<table>_held` until the table's next load. Each table is
    processed independently.
    """
    spark = warehouse.spark

    def audit_and_publish(name: str) -> tuple[str, int, int, str]:
        if warehouse.notes(name, RAW) is None:
            warehouse.materialize_table(sources[name].limit(0), name, RAW)
        candidate = warehouse.stage(sources[name], name, RAW)
        table_checks = [check for check in checks if check.table == name]
        results = (
            run_checks({name: candidate.rows}, table_checks).collect()
            if table_checks
            else []
        )
        status = _get_publish_status(results)
        if status == HELD:
            warehouse.hold(candidate)
        else:
            warehouse.publish(candidate)
        n_null_ids = sum(
            row.failures
            for row in results
            if (row.check_name, row.column_names) == (NOT_NULL, "id")
        )
        return name, candidate.rows.count(), n_null_ids, status

    schema = "table_name string, n_rows bigint, n_null_ids bigint, status string"
    with warehouse.exclusively():
        return create_literal_df(
            spark, run_concurrently(spark, audit_and_publish, sources), schema
        )


def _get_publish_status(results: Sequence[Row]) -> str:
    statuses = {row.status for row in results}
    if ERROR in statuses:
        return HELD
    return PUBLISHED_WITH_WARNING if WARN in statuses else PUBLISHED

"""Test helpers for starting Spark, writing small catalogues and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from reelmart.runtime.session import build_session, session_settings
from reelmart.runtime.sizing import ROWS_PER_TASK
from reelmart.schemas import TABLES


def start_session(catalog_dir: Path) -> SparkSession:
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(catalog_dir),
    }
    session = build_session("local[*]", local_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def write_catalogue(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every table as Parquet from tuples in schema order. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    assert set(tables) <= set(TABLES)
    for name, spec in TABLES.items():
        records = [
            dict(zip(spec.columns, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(spec.schema)),
            data_dir / spec.parquet_name,
        )
    return str(data_dir)


def film(film_id, year=2000, minute=None, rating=None, name="A film", description=""):
    """Build a `movies` row."""
    return (film_id, name, year, "", description, minute, rating)


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def edit(update_id, film_id, changed_at, received_at=None, deleted=False, **attributes):
    """Build a `movie_updates` row."""
    _, *values = film(film_id, **attributes)
    return (
        update_id,
        film_id,
        utc_timestamp(changed_at),
        utc_timestamp(received_at or changed_at),
        deleted,
        *values,
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return [
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row)
        for row in result
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates. Floats use a tolerance, and NaN equals NaN."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, expected)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_large_tables(spark: SparkSession, rows_per_task: int = 16):
    """Exercise large-table code paths on small data by disabling auto-broadcast and lowering the hot-key threshold."""
    return session_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": -1, ROWS_PER_TASK: rows_per_task},
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.5e}" for value in row if isinstance(value, float)]


def _same_value(mine, theirs) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float):
        return math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(mine) and math.isnan(theirs)
        )
    return mine == theirs

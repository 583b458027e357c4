"""Define and evaluate declarative data quality checks."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from reelmart.functions.sql_text import identifier, literals
from reelmart.operators.keys import count_by_key
from reelmart.operators.rows import drop_nulls, union_all

NOT_NULL = "not_null"
UNIQUE = "unique"
UNIQUE_COMBINATION = "unique_combination"
PASS, WARN, ERROR = "pass", "warn", "error"

REPORT_SCHEMA = "table_name string, check_name string, column_names string, severity string, failures bigint, status string"


@dataclass(frozen=True)
class Check:
    """An assertion on a table. An `error` failure blocks downstream dependents; a `warn` failure is only reported."""

    table: str
    kind: str
    columns: tuple[str, ...]
    severity: str = ERROR

    def __post_init__(self) -> None:
        if self.kind not in (NOT_NULL, UNIQUE, UNIQUE_COMBINATION):
            raise ValueError(f"unknown kind of check: {self.kind!r}")
        if self.severity not in (WARN, ERROR):
            raise ValueError(f"unknown severity: {self.severity!r}")
        if not self.columns or (
            self.kind != UNIQUE_COMBINATION and len(self.columns) > 1
        ):
            raise ValueError(
                f"{self.kind} cannot be checked on the columns {self.columns}"
            )

    @property
    def labels(self) -> tuple[str, str, str, str]:
        """The column values that identify this check in a report."""
        return self.table, self.kind, ",".join(self.columns), self.severity


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows that fail a not-null check on the column."""
    return df.filter(col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null value that fails a uniqueness check, with its `n_records`."""
    return unique_combination(drop_nulls(df, [column]), [column])


def unique_combination(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each duplicate composite key with its `n_records` and any extra aggregates. Nulls compare as equal."""
    return (
        df.groupBy(*columns)
        .agg(count("*").alias("n_records"), *extra_aggs)
        .filter(col("n_records") > 1)
    )


def run_checks(tables: Mapping[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """Return one row per check with its `failures` count and `status`: `pass`, or its severity if it failed."""
    return run_checks_with_row_counts(tables, checks).drop("n_rows")


def run_checks_with_row_counts(
    tables: Mapping[str, DataFrame], checks: Iterable[Check]
) -> DataFrame:
    """Like `run_checks`, but include the table's `n_rows` for checks that ran a full scan, and null for the rest."""
    results = union_all(
        _evaluate_checks(tables[table], key, group)
        for (table, key), group in _group_checks_by_key(checks).items()
    )
    return results.withColumn(
        "status", when(col("failures") == 0, PASS).otherwise(col("severity"))
    )


def _group_checks_by_key(
    checks: Iterable[Check],
) -> dict[tuple[str, tuple[str, ...]], list[Check]]:
    """Group checks by table and key. A not-null check is grouped with a uniqueness check that covers its column."""
    groups = defaultdict(list)
    for check in sorted(checks, key=lambda check: check.kind == NOT_NULL):
        covering_keys = [
            key
            for table, key in groups
            if table == check.table and check.columns[0] in key
        ]
        groups[
            check.table,
            (
                covering_keys[0]
                if check.kind == NOT_NULL and covering_keys
                else check.columns
            ),
        ].append(check)
    return groups


def _evaluate_checks(
    df: DataFrame, key: Sequence[str], checks: Sequence[Check]
) -> DataFrame:
    if all(check.kind == NOT_NULL for check in checks):
        # Parquet null-count statistics let this scan skip nearly all row groups.
        counts, n_rows_sql = (
            not_null(df, key[0]).withColumn("n_records", lit(1)),
            "CAST(NULL AS BIGINT)",
        )
    else:
        counts, n_rows_sql = (
            count_by_key(df, key, "n_records"),
            "coalesce(sum(n_records), 0)",
        )
    structs_sql = ", ".join(
        f"struct({literals(check.labels)}, {_failure_count_sql(check)}, {n_rows_sql})"
        for check in checks
    )
    results = counts.selectExpr(f"array({structs_sql}) AS results").selectExpr(
        "inline(results)"
    )
    return results.toDF(
        "table_name", "check_name", "column_names", "severity", "failures", "n_rows"
    )


def _failure_count_sql(check: Check) -> str:
    """Return the SQL aggregate that counts a check's failures from the per-key `n_records`."""
    column = identifier(check.columns[0])
    return {
        NOT_NULL: f"coalesce(sum(n_records) FILTER (WHERE {column} IS NULL), 0)",
        UNIQUE: f"count_if(n_records > 1 AND {column} IS NOT NULL)",
        UNIQUE_COMBINATION: "count_if(n_records > 1)",
    }[check.kind]

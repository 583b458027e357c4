"""Key-based counts and deduplication, using partial aggregation to reduce hot keys before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
)

from reelmart.operators.joins import lookup_join


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Remove duplicate rows, treating nulls as equal."""
    return df.distinct()


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of values in `columns`."""
    return df.select(*columns).distinct()


def count_by_key(
    df: DataFrame, keys: Sequence[str], output_col: str = "n_rows"
) -> DataFrame:
    """Count the rows for each key, including null keys."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def with_key_count(
    df: DataFrame, keys: Sequence[str], output_col: str = "id_count"
) -> DataFrame:
    """Add a column with the number of rows that share each row's key.

    Joins back the counts of duplicate keys only. A window would send all rows of a key to a single task.
    """
    dup_counts = count_by_key(df, keys, output_col).filter(col(output_col) > 1)
    return lookup_join(df, dup_counts, keys, "left", nulls_match=True).withColumn(
        output_col, coalesce(output_col, lit(1))
    )


def drop_non_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the rows whose key occurs exactly once. Null keys are treated as equal.

    A single aggregation is enough: for a key with one row, `any_value` returns that row's values. Each map task
    shuffles one row per key, and columns that the caller never reads are pruned from the scan.
    """
    value_aggs = [
        any_value(name).alias(name) for name in df.columns if name not in keys
    ]
    aggregated = df.groupBy(*keys).agg(count("*").alias("_n_rows"), *value_aggs)
    return aggregated.filter(col("_n_rows") == 1).select(*df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the smallest `order_by` value for each key. Nulls sort first."""
    return _aggregate_and_unpack(
        df, keys, min_by(_pack_non_key_columns(df, keys), struct(*order_by))
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the largest `order_by` value for each key."""
    return _aggregate_and_unpack(
        df, keys, max_by(_pack_non_key_columns(df, keys), struct(*order_by))
    )


def _pack_non_key_columns(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*[name for name in df.columns if name not in keys])


def _aggregate_and_unpack(
    df: DataFrame, keys: Sequence[str], row_agg: Column
) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(row_agg.alias("_row"))
        .select(*keys, "_row.*")
        .select(*df.columns)
    )

"""Projections, filters and unions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def select_except(df: DataFrame, exclude: Iterable[str]) -> DataFrame:
    """Select all columns except those in `exclude`, preserving their order. Unknown names are ignored."""
    return df.drop(*exclude)


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, the filter is pushed down to the Parquet scan."""
    return reduce(lambda acc, name: acc.where(col(name).isNotNull()), columns, df)


def filter_at_most(df: DataFrame, column: str, max_value: int) -> DataFrame:
    """Keep the rows where `column` is at most `max_value`."""
    return df.where(col(column) <= max_value)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source_label(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union the DataFrames as in `union_all`, prepending a column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Its size is known and reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)

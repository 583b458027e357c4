"""Sort lake files by film id and index their id ranges, so range queries can skip most files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    regexp_extract,
    spark_partition_id,
)

from reelmart.operators.rows import create_literal_df, union_with_source_label
from reelmart.operators.windows import with_row_number
from reelmart.runtime.parallel import run_concurrently
from reelmart.runtime.scratch import scratch_scope
from reelmart.schemas import TABLES
from reelmart.sinks.lake import hold_lake, raw_prefix, report_path, write_parquet
from reelmart.sources.tables import load, table_path

MAX_ROWS_PER_FILE = 4_000_000
# Split small tables into this many files so they still benefit from file skipping, unless the files would be tiny.
_MIN_FILES = 16
_MIN_ROWS_PER_FILE = 10_000

_FILE_INDEX_NAME = "sorted_files"


def sort_lake(
    tables: Mapping[str, DataFrame],
    lake: str,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Overwrite the lake's tables with evenly sized files sorted by `id`, nulls first, and write a file index.

    Files are split by row number, so a hot id can span several. The index has each file's `table_name`, 1-based
    `file_no`, `file_name`, `n_rows`, `n_null_ids`, `min_id` and `max_id`, plus the input row count as `table_rows`.
    """
    spark = next(iter(tables.values())).sparkSession
    with hold_lake(spark, lake) as locked_lake, scratch_scope(spark):
        row_counts = dict(
            zip(tables, run_concurrently(spark, lambda df: df.count(), tables.values()))
        )
        sorted_dfs = run_concurrently(
            spark,
            lambda name: _partition_into_sorted_files(
                tables[name], row_counts[name], max_rows_per_file
            ),
            tables,
        )
        locked_lake.write(dict(zip(tables, sorted_dfs)))
        file_index = union_with_source_label(
            {
                name: _build_file_index(
                    load(spark, raw_prefix(lake), name), row_counts[name]
                )
                for name in tables
            }
        )
        write_parquet(file_index, report_path(lake, _FILE_INDEX_NAME))
    return spark.read.schema(file_index.schema).parquet(
        report_path(lake, _FILE_INDEX_NAME)
    )


def read_id_range(
    spark: SparkSession, lake: str, table_name: str, min_id: int, max_id: int
) -> DataFrame:
    """Read an inclusive id range from a sorted table, opening only the files that overlap the range."""
    overlaps = (
        (col("table_name") == table_name)
        & (col("min_id") <= max_id)
        & (col("max_id") >= min_id)
    )
    files = (
        spark.read.parquet(report_path(lake, _FILE_INDEX_NAME))
        .filter(overlaps)
        .select("file_name")
        .collect()
    )
    paths = [
        f"{table_path(raw_prefix(lake), table_name)}/{file.file_name}" for file in files
    ]
    schema = TABLES[table_name].schema
    df = (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_literal_df(spark, [], schema)
    )
    return df.filter(col("id").between(min_id, max_id))


def _partition_into_sorted_files(
    df: DataFrame, n_rows: int, max_rows_per_file: int
) -> DataFrame:
    """Create one sorted partition per file. The input partition id breaks ties, so duplicates don't skew the sort."""
    rows_per_file = min(
        max(n_rows // _MIN_FILES, _MIN_ROWS_PER_FILE), max_rows_per_file
    )
    numbered_df = with_row_number(
        df.withColumn("_origin", spark_partition_id()), ["id", "_origin"], "_number"
    )
    partition_id = expr(f"int((_number - 1) div {rows_per_file})")
    n_files = max(1, -(-n_rows // rows_per_file))
    return (
        numbered_df.repartitionById(n_files, partition_id)
        .select(*df.columns)
        .sortWithinPartitions("id")
    )


def _build_file_index(stored_df: DataFrame, table_rows: int) -> DataFrame:
    file_stats = stored_df.groupBy(col("_metadata.file_name").alias("file_name")).agg(
        count("*").alias("n_rows"),
        count_if(isnull("id")).alias("n_null_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    file_no = regexp_extract("file_name", r"part-(\d+)", 1).cast("int") + 1
    return file_stats.select(
        file_no.alias("file_no"), "*", lit(table_rows).cast("long").alias("table_rows")
    )

"""File listings as DataFrames, and helpers to partition them by read cost."""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count_if, lit, ltrim
from pyspark.sql.pandas.types import from_arrow_schema

from reelmart.operators.rows import union_all
from reelmart.runtime.files import SharedPath, resolve_arrow_file_system
from reelmart.runtime.scratch import materialize_measured

# Costs are in bytes read: the estimated overhead of opening a file, and the target range of work per task.
OPEN_COST = 16 << 10
MIN_TASK_COST = 2 << 20
MAX_TASK_COST = 128 << 20

_LISTING_SCHEMA = pa.schema(
    {"suffix": pa.string(), "is_file": pa.bool_(), "n_bytes": pa.int64()}
)
_FOLDERS_PER_TASK = 16


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List every file under a folder, with its `delivery` (the relative path), full `path` and `n_bytes`.

    The tree is traversed breadth-first, with each level's folders distributed across tasks. Unlike Spark's file
    sources, this includes empty files, which must be reported as invalid. Names that start with a dot or an
    underscore are skipped.
    """
    root = SharedPath(spark, folder)
    if not root.exists():
        raise FileNotFoundError(f"{root} does not exist")
    folders = spark.range(0, 1, numPartitions=1).select(lit("").alias("suffix"))
    levels = []
    while folders is not None:
        listing = folders.mapInArrow(
            partial(_list_folders, str(root)), from_arrow_schema(_LISTING_SCHEMA)
        )
        entries, metrics = materialize_measured(
            listing, "listing", n_folders=count_if(~col("is_file"))
        )
        levels.append(entries.where("is_file"))
        n_tasks = math.ceil(metrics["n_folders"] / _FOLDERS_PER_TASK)
        folders = (
            entries.where(~col("is_file")).select("suffix").repartition(n_tasks)
            if n_tasks
            else None
        )
    path = concat(lit(str(root)), "suffix")
    return union_all(levels).select(
        ltrim("suffix", lit("/")).alias("delivery"), path.alias("path"), "n_bytes"
    )


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_arrow_file_system(root)
    for suffix in (
        suffix for batch in batches for suffix in batch["suffix"].to_pylist()
    ):
        path_info = file_system.get_file_info(base_path + suffix)
        entries = (
            [path_info]
            if path_info.is_file
            else file_system.get_file_info(FileSelector(path_info.path))
        )
        rows = [
            {
                "suffix": entry.path.removeprefix(base_path),
                "is_file": entry.is_file,
                "n_bytes": entry.size,
            }
            for entry in entries
            if entry is path_info or not entry.base_name.startswith((".", "_"))
        ]
        yield pa.RecordBatch.from_pylist(rows, _LISTING_SCHEMA)


def estimate_read_cost() -> Column:
    """Estimate the cost of reading a listed file, in bytes."""
    return col("n_bytes") + OPEN_COST


def repartition_by_cost(files: DataFrame, total_cost: int | None) -> DataFrame:
    """Repartition a file listing, choosing the number of partitions from the total read cost.

    The listing itself is tiny, so Spark would otherwise read all the files in a single task.
    """
    total_cost = total_cost or 0
    parallelism = min(
        files.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_cost / MIN_TASK_COST),
    )
    n_tasks = max(parallelism, math.ceil(total_cost / MAX_TASK_COST))
    return files.repartition(n_tasks) if n_tasks > 1 else files.coalesce(1)

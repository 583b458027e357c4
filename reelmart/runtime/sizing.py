"""Input size estimation and partition sizing. None of these functions triggers a Spark job."""

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = "spark.reelmart.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MIN_BYTES_PER_PARTITION = 1 << 20
# Rows expand to about 20 times their on-disk size when decoded for a sort.
_SORTED_BYTES_PER_PARTITION = 8 << 20
_SCAN_PLAN_NODES = {"LogicalRelation", "Project", "Filter", "Union", "Generate"}


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the files and literal rows `df` reads. Unknown sizes are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).computeStats().sizeInBytes()
        for index in range(leaves.size())
    )


def has_small_input(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is within the session's broadcast threshold.

    An explicit repartition indicates row fan-out, so a plan that contains one is never considered small.
    """
    spark = df.sparkSession
    repartition_pattern = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    ).REPARTITION_OPERATION()
    if df._jdf.queryExecution().analyzed().containsPattern(repartition_pattern):
        return False
    return (
        estimate_input_bytes(df)
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )


def is_large_scan(df: DataFrame) -> bool:
    """Return whether `df` scans more than `MIN_BYTES_PER_PARTITION` and has no shuffle, so it is cheap to rescan."""

    def is_scan_only(plan) -> bool:
        children = plan.children()
        return plan.nodeName() in _SCAN_PLAN_NODES and all(
            is_scan_only(children.apply(i)) for i in range(children.size())
        )

    return estimate_input_bytes(df) > MIN_BYTES_PER_PARTITION and is_scan_only(
        df._jdf.queryExecution().analyzed()
    )


def partitions_for(df: DataFrame) -> int:
    """Return the partition count for a shuffle that adaptive query execution (AQE) cannot resize.

    Uses the session's shuffle partition count, reduced for small inputs to just enough to keep all cores busy.
    """
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_input_bytes(df) // MIN_BYTES_PER_PARTITION,
    )
    return min(int(spark.conf.get(SHUFFLE_PARTITIONS)), target_partitions)


def get_sort_partition_count(df: DataFrame) -> int:
    """Like `partitions_for`, but exceed the session's partition count if needed to sort each partition in memory."""
    input_bytes = estimate_input_bytes(df) if df.inputFiles() else 0
    is_size_known = (
        input_bytes
        < df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return max(
        partitions_for(df),
        input_bytes // _SORTED_BYTES_PER_PARTITION if is_size_known else 0,
    )

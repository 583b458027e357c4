"""Window functions over groups that may be too large for one task.

Each group is split into ordered slices, and a Spark window runs within each slice. Cross-slice state, such as the
total of earlier slices, comes from a second window over one summary row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
)

from reelmart.runtime.scratch import materialize, materialize_measured

# Number of low bits in which `monotonically_increasing_id` stores a row's position within its partition.
_POSITION_BITS = 33


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A three-phase window function: aggregate each slice, propagate results across slices, finalize each row."""

    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def sliced_lag(value: Column) -> SlicedWindowFunction:
    """Build a sliced `lag`. `value` must be non-null; wrap nullable columns in a struct."""
    return SlicedWindowFunction(
        lambda order_by: max_by(value, order_by),
        lambda summary, summary_window: lag(summary).over(summary_window),
        lambda carry, row_window: coalesce(lag(value).over(row_window), carry),
    )


def following(value: Column) -> SlicedWindowFunction:
    """Build a sliced `lead`. `value` must be non-null."""
    return SlicedWindowFunction(
        lambda order_by: min_by(value, order_by),
        lambda summary, summary_window: lead(summary).over(summary_window),
        lambda carry, row_window: coalesce(lead(value).over(row_window), carry),
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Build a sliced cumulative sum that includes the current row. `value` must be non-null."""
    return SlicedWindowFunction(
        lambda order_by: F.sum(value),
        lambda summary, summary_window: F.sum(summary).over(
            _cumulative_frame(summary_window)
        )
        - summary,
        lambda carry, row_window: carry
        + F.sum(value).over(_cumulative_frame(row_window)),
    )


def group_sum(value: Column) -> SlicedWindowFunction:
    """Build a sliced sum over each row's entire group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SlicedWindowFunction(
        lambda order_by: F.sum(value),
        lambda summary, summary_window: F.sum(summary).over(
            summary_window.rowsBetween(*unbounded_frame)
        ),
        lambda carry, row_window: carry,
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    slice_by: Column,
    **functions: SlicedWindowFunction
) -> DataFrame:
    """Add one column per function, equivalent to a window partitioned by `keys` and ordered by `order_by`.

    `order_by` must be unique within a key, and `slice_by` must be non-decreasing in that order. A task processes
    either the rows of one slice of a key or the summaries of all its slices.
    """
    sliced = df.withColumn("_slice", struct(*keys, slice_by.alias("_position")))
    summaries = sliced.groupBy("_slice").agg(
        *[f.summarize(order_by).alias(name) for name, f in functions.items()]
    )
    summary_window = Window.partitionBy(*[col("_slice")[key] for key in keys]).orderBy(
        "_slice._position"
    )
    carry = struct(
        *[
            f.carry(col(name), summary_window).alias(name)
            for name, f in functions.items()
        ]
    )
    row_window = Window.partitionBy("_slice").orderBy(order_by)
    output_cols = [
        f.finish(col("_carried")[name], row_window).alias(name)
        for name, f in functions.items()
    ]
    return sliced.join(
        summaries.select("_slice", carry.alias("_carried")), "_slice"
    ).select(*df.columns, *output_cols)


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows per key by `order_by`, with a 1-based row number in `rank_col`.

    Each input partition contributes at most `k` rows per key to the final ranking. For small `k`, Spark's window group
    limit optimization does this automatically.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        partition_rank = row_number().over(
            Window.partitionBy(*keys, "_part").orderBy(*order_by)
        )
        ranked = df.withColumn("_part", spark_partition_id()).withColumn(
            rank_col, partition_rank
        )
        df = ranked.filter(col(rank_col) <= k).drop("_part")
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based global row number ordered by `order_by`, avoiding a single-partition sort."""
    # Materialize because Spark may choose different range boundaries each time it recomputes the sort.
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id()),
        "sorted",
    )
    with_ranges = sorted_df.withColumn("_range", shiftright(output_col, _POSITION_BITS))
    # One row per shuffle partition, which bounds the size of both the window and the broadcast.
    sizes = with_ranges.groupBy("_range").agg(count("*").alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range")) - col("_size")).alias("_offset"),
    )
    position = col(output_col) - shiftleft("_range", _POSITION_BITS)
    return with_ranges.join(broadcast(offsets), "_range").select(
        *df.columns, (col("_offset") + position + 1).alias(output_col)
    )


def materialize_with_dense_ids(df: DataFrame, id_col: str, label: str) -> DataFrame:
    """Materialize `df` and compact the `monotonically_increasing_id` values in `id_col`, preserving their order.

    Smaller gaps may remain. The column is cast to a 32-bit integer if the IDs fit, which reduces shuffle size.
    """
    partition_id = shiftright(id_col, _POSITION_BITS)
    position = col(id_col) % (1 << _POSITION_BITS)
    materialized, max_values = materialize_measured(
        df, label, part=F.max(partition_id), position=F.max(position)
    )
    n_partitions = (max_values["part"] or 0) + 1
    stride = (max_values["position"] or 0) + 1
    return materialized.withColumn(
        id_col,
        (partition_id * stride + position).cast(
            "int" if n_partitions * stride < 1 << 31 else "long"
        ),
    )


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add a running sum of `value_col` per key, using range partitioning to balance the slices.

    `order_by` must be unique within a key.
    """
    # Materialize because Spark may choose different range boundaries each time it recomputes the partitioning.
    with_ranges = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )
    with_sums = apply_sliced_window(
        with_ranges,
        keys,
        struct(*order_by),
        col("_range"),
        **{output_col: running_sum(col(value_col))}
    )
    return with_sums.drop("_range")

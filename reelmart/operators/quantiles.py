"""Exact per-group quantiles, computed from value histograms rather than individual rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from reelmart.operators.keys import count_by_key
from reelmart.operators.rows import drop_nulls


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles with linear interpolation, returning one row per key that has a non-null value.

    Intended for low-cardinality values, such as minutes or days. Rows are first aggregated to a count per key and
    value, so a task sorts only a key's distinct values, regardless of its row count.
    """
    key_window = Window.partitionBy(*keys)
    histogram = count_by_key(
        drop_nulls(df, [value_col]), [*keys, value_col], "_n"
    ).select(
        *keys,
        value_col,
        F.sum("_n").over(key_window.orderBy(value_col)).alias("_reached"),
        F.sum("_n").over(key_window).alias("_total"),
    )

    def get_value_at(index: Column) -> Column:
        return F.min(when(col("_reached") > index, col(value_col))).cast("double")

    def compute_quantile(q: float) -> Column:
        position = (col("_total") - 1) * q
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return histogram.groupBy(*keys).agg(
        *[compute_quantile(q).alias(name) for name, q in quantiles.items()]
    )

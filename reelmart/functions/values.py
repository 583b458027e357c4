"""Expressions for years, ratings and timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    isnan,
    lit,
    pmod,
    unix_micros,
    when,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def decade_of(year_col: str = "date") -> Column:
    """Round a year down to the start of its decade."""
    return col(year_col) - pmod(col(year_col), lit(10))


def rating_or_null(rating_col: str = "rating") -> Column:
    """Replace NaN ratings with null, since both mean the film is unrated."""
    return when(~isnan(rating_col), col(rating_col))


def time_bucket(timestamp_col: str, bucket_micros: int) -> Column:
    """Return a timestamp's bucket index, using buckets of `bucket_micros` microseconds counted from the epoch."""
    epoch_micros = unix_micros(timestamp_col)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, lit(bucket_micros)), lit(bucket_micros)
    )


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(time_bucket(timestamp_col, MICROS_PER_DAY).cast("int"))

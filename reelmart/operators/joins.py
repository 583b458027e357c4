"""Skew-aware joins.

Adaptive execution splits a skewed join only if both sides come directly from a shuffle, which holds for materialized
tables but not for aggregates, and it ignores the size of the join output. These operators therefore count rows per key
themselves and salt each hot key across as many tasks as its rows require.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from reelmart.runtime.scratch import materialize_measured
from reelmart.runtime.sizing import (
    has_small_input,
    is_large_scan,
    partitions_for,
    rows_per_task,
)

# A materialized lookup is broadcast up to this measured size. Larger ones are joined like any other table.
MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 48
# Salts are hash partitioned, so with only one salt per task some tasks would get several and others none.
SALTS_PER_TASK = 8
_KEY_BUCKETS = 1 << 14

# The result of `find_hot_keys` (None if there are no hot keys), or `UNCOUNTED` if it has not been computed yet.
HotKeys = DataFrame | None | Literal["uncounted"]
UNCOUNTED: HotKeys = "uncounted"


class MaterializedLookup:
    """A materialized, usually small join input. `rows` has a broadcast hint only if its size is within the limit."""

    def __init__(self, df: DataFrame, **metrics: Column):
        row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
        materialized, self.measured = materialize_measured(
            df, "list", n_bytes=F.sum(row_bytes), **metrics
        )
        self.n_rows: int = self.measured["n_rows"]
        self.fits: bool = (self.measured["n_bytes"] or 0) <= MAX_BROADCAST_BYTES
        self.rows = broadcast(materialized) if self.fits else materialized

    def attach_to(self, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Inner join `facts` to this lookup, skipping hot key detection if the lookup is broadcast."""
        return (
            facts.join(self.rows, list(keys))
            if self.fits
            else lookup_join(facts, self.rows, keys)
        )

    def prefilter(self, df: DataFrame) -> DataFrame:
        """Drop unmatched rows ahead of a shuffle join using a broadcast semi join. No-op if the lookup is too large."""
        return df.join(self.rows, self.rows.columns, "left_semi") if self.fits else df


def equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Perform an inner or left-sided equi-join, preserving the left column order. Null-safe if `nulls_match` is set."""
    renamed = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    key_pairs = [(col(key), col(f"_right_{key}")) for key in keys]
    condition = [
        lhs.eqNullSafe(rhs) if nulls_match else lhs == rhs for lhs, rhs in key_pairs
    ]
    return left.join(renamed, condition, how).drop(*[f"_right_{key}" for key in keys])


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    hot: HotKeys = UNCOUNTED,
) -> DataFrame:
    """Join `facts`, whose keys may be skewed, to `lookup`, which has one row or a small, bounded number per key.

    If either side's input is small enough that Spark may broadcast it, a plain join is used. Otherwise the keys of
    `facts` are counted eagerly, so materialize it first if it is expensive to compute. The result is a single join that
    reads each side once and is salted only if there are hot keys. Pass precomputed `hot` keys to skip the count.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be a {how} join")
    if hot is UNCOUNTED:
        hot = (
            None
            if has_small_input(lookup) or has_small_input(facts)
            else find_hot_keys(facts, keys)
        )
    if hot is None:
        return equi_join(facts, lookup, keys, how, nulls_match)
    # Salting by partition id also splits identical rows, reads no extra columns, and is stable across task retries.
    salted = _assign_salt(facts, hot, keys, "_salt", spark_partition_id())
    return equi_join(
        salted,
        _replicate_per_salt(lookup, hot, keys, "_salt"),
        [*keys, "_salt"],
        how,
        nulls_match,
    ).drop("_salt")


def map_category(
    df: DataFrame, lookup: DataFrame, on: str, value: str, default: str
) -> DataFrame:
    """Add the lookup's `value` column by exact match on the join key `on`. Null and unmatched keys get `default`."""
    mapped = lookup_join(df, lookup.select(on, value), [on], "left")
    return mapped.withColumn(value, coalesce(value, lit(default)))


def attach_category(facts: DataFrame, categories: DataFrame, on: str) -> DataFrame:
    """Left join each fact to its category, or null if it has none. `on` is unique on both sides, so there is no skew."""
    return facts.join(categories, on, "left")


@contextmanager
def laid_out(facts: DataFrame, key: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Pre-partition distinct `facts` for repeated inner lookup joins on `key`, and yield the join function.

    The rows are partitioned, sorted and cached once, with hot keys salted, so each join shuffles only its lookup side.
    `facts` should be materialized, so that cached partitions are cheap to recompute if an executor is lost.
    """
    n_partitions, keys, prepared = partitions_for(facts), [key], facts
    hot = None if has_small_input(facts) else find_hot_keys(facts, [key])
    if hot is not None:
        hot = hot.withColumn(
            "_n_tasks", least("_n_tasks", lit(n_partitions)) * SALTS_PER_TASK
        )
        keys, prepared = [key, "_salt"], _assign_salt(
            facts, hot, [key], "_salt", xxhash64(*facts.columns)
        )
    prepared = (
        prepared.repartition(n_partitions, *keys).sortWithinPartitions(*keys).persist()
    )

    def join_lookup(lookup: DataFrame) -> DataFrame:
        replicated = (
            lookup if hot is None else _replicate_per_salt(lookup, hot, [key], "_salt")
        )
        # Repartition the lookup: if an aggregate left it with more partitions, Spark would shuffle the facts to match.
        return (
            prepared.hint("merge")
            .join(replicated.repartition(n_partitions, *keys), keys)
            .drop("_salt")
        )

    try:
        yield join_lookup
    finally:
        prepared.unpersist()


def expanding_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a high fan-out inner join, fixing the partition count so that partitions are not coalesced."""
    return left.repartition(partitions_for(left), *keys).join(right, list(keys))


def join_in_tiles(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Perform a many-to-many inner join of distinct rows, splitting each hot key's output into task-sized tiles.

    On each side, a hot key's rows are salted into as many buckets as needed and replicated for every salt of the other
    side. Both sides are counted eagerly, so materialize them first if they are expensive to compute.
    """
    left_hot, right_hot = (
        find_hot_keys(side, keys, get_pair_skew_threshold(side))
        for side in (left, right)
    )
    join_keys = list(keys)
    if left_hot is not None:
        left = _assign_salt(left, left_hot, keys, "_row", xxhash64(*left.columns))
        right = _replicate_per_salt(right, left_hot, keys, "_row")
        join_keys.append("_row")
    if right_hot is not None:
        left = _replicate_per_salt(left, right_hot, keys, "_column")
        right = _assign_salt(
            right, right_hot, keys, "_column", xxhash64(*right.columns)
        )
        join_keys.append("_column")
    return expanding_join(left, right, join_keys).drop("_row", "_column")


def get_pair_skew_threshold(df: DataFrame) -> int:
    """Return the row count above which a key's row pairs exceed the per-task row limit."""
    return math.isqrt(rows_per_task(df.sparkSession))


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    limit: int | None = None,
    size: str | None = None,
) -> DataFrame | None:
    """Find and materialize the keys whose row count exceeds the per-task `limit`, or return None if there are none.

    `_n_tasks` is the number of tasks a key needs. For pre-aggregated input, `df` holds one row per key and `size`
    names its count column.
    """
    if not limit:
        limit = rows_per_task(df.sparkSession)
        if not size and is_large_scan(df):
            # A key can be hot only if its hash bucket is, so keys in the other buckets need not be shuffled.
            df = df.select(*keys, pmod(xxhash64(*keys), _KEY_BUCKETS).alias("_bucket"))
            hot_buckets = find_hot_keys(df, ["_bucket"], limit)
            if hot_buckets is None:
                return None
            df = df.join(hot_buckets, "_bucket", "left_semi")
    if size:
        counts = df.filter(col(size) > limit).select(
            *keys, ceil(col(size) / limit).cast("int").alias("_n_tasks")
        )
    else:
        counts = df.groupBy(*keys).agg(
            ceil(count("*") / limit).cast("int").alias("_n_tasks")
        )
    hot = MaterializedLookup(counts.filter(col("_n_tasks") > 1))
    return hot.rows if hot.n_rows else None


def with_task_count(
    df: DataFrame, hot: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Add `_n_tasks` from the result of `find_hot_keys`, defaulting to 1 for keys that are not hot."""
    if hot is None:
        return df.withColumn("_n_tasks", lit(1))
    return equi_join(df, hot, keys, "left", nulls_match=True).withColumn(
        "_n_tasks", coalesce("_n_tasks", lit(1))
    )


def _assign_salt(
    df: DataFrame,
    hot: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    salt_source: Column,
) -> DataFrame:
    """Assign each row one of its key's salts using `salt_source`, which must be stable across task retries."""
    salt = pmod(salt_source, col("_n_tasks")).cast("int")
    return with_task_count(df, hot, keys).withColumn(salt_col, salt).drop("_n_tasks")


def _replicate_per_salt(
    df: DataFrame, hot: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    """Replicate each row once for every salt of its key."""
    all_salts = explode(sequence(lit(0), col("_n_tasks") - 1))
    return (
        with_task_count(df, hot, keys).withColumn(salt_col, all_salts).drop("_n_tasks")
    )

"""Reproducible random sampling and ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit, struct, substring, when

from reelmart.functions.randomness import DEFAULT_SEED, random_key
from reelmart.operators.joins import find_hot_keys, equi_join, with_task_count
from reelmart.operators.keys import first_per_key, count_by_key
from reelmart.operators.windows import (
    group_sum,
    apply_sliced_window,
    running_sum,
    top_k_per_key,
)

# Number of leading hex digits of the random key used to split a hot group, giving 65,536 slices.
_SLICE_DIGITS = 4


def _draw(df: DataFrame, keys: Sequence[str], seed: int | None) -> Column:
    """Build a sort key from the row's random key, with the non-key columns as tiebreakers."""
    value_cols = [name for name in df.columns if name not in keys]
    return struct(random_key([*keys, *value_cols], seed).alias("_key"), *value_cols)


def sample_one_per_key(
    df: DataFrame, keys: Sequence[str], seed: int | None = DEFAULT_SEED
) -> DataFrame:
    """Sample one row per key, uniformly over distinct rows. Duplicates share a random key, so they add no weight."""
    return first_per_key(df, keys, [_draw(df, keys, seed)])


def with_random_rank(
    df: DataFrame,
    keys: Sequence[str],
    seed: int | None = DEFAULT_SEED,
    out: str = "rn",
    size: str = "group_size",
) -> DataFrame:
    """Add a random 1-based rank within each key as `out`, and the key's row count as `size`.

    Rows must be distinct. Only hot keys are split into slices; other keys cost one summary row each.
    """
    randomized = with_task_count(df, find_hot_keys(df, keys), keys).withColumn(
        "_draw", _draw(df, keys, seed)
    )
    slice_by = when(col("_n_tasks") > 1, substring("_draw._key", 1, _SLICE_DIGITS))
    functions = {size: group_sum(lit(1)), out: running_sum(lit(1))}
    return apply_sliced_window(
        randomized, keys, col("_draw"), slice_by, **functions
    ).select(*df.columns, size, out)


def sample_per_key(
    df: DataFrame, keys: Sequence[str], n: int, seed: int | None = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample up to `n` rows per key. `weight` is the number of input rows each sampled row represents."""
    sampled = top_k_per_key(df, keys, [_draw(df, keys, seed)], n, "_place")
    with_sizes = equi_join(
        sampled, count_by_key(df, keys, "_size"), keys, "inner", nulls_match=True
    )
    return with_sizes.select(
        *df.columns, (col("_size") / least("_size", lit(n))).alias("weight")
    )

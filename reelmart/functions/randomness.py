"""Random sort keys that are stable across task retries and repartitioning."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, md5

DEFAULT_SEED = 42


def random_key(columns: Sequence[str], seed: int | None = DEFAULT_SEED) -> Column:
    """Return a uniform random sort key that depends only on the seed and the row: the hex MD5 of `seed:value:value`.

    `rand()` can produce different values when a task is retried. With `seed=None`, a seed is generated once on the
    driver, so the order varies between calls but not between tasks. Null values are omitted from the hash input.
    """
    effective_seed = secrets.randbits(63) if seed is None else seed
    return md5(
        concat_ws(
            ":",
            lit(str(effective_seed)),
            *[col(name).cast("string") for name in columns]
        )
    )

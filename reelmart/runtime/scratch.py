"""Working space in the folder that the cluster shares under `spark.checkpoint.dir`.

Intermediate results are written there as Parquet. That cuts their lineage, survives the loss of any executor, and
tells the optimizer their true size.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from reelmart.runtime.files import SharedPath
from reelmart.runtime.sizing import has_small_input

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="reelmart-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return the fully qualified `output_dir`, defaulting to a new shared path that is not cleaned up."""
    return str(
        SharedPath(
            spark,
            output_dir
            or f"{get_shared_folder(spark)}/reelmart-output-{uuid.uuid4().hex}",
        )
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, deleted when the enclosing `scratch_scope` or the application exits."""
    return f"{_current_scratch_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete this scope's scratch files on exit. Yields a function that materializes a result in the outer scope."""
    outer_context = copy_context()
    with SharedPath(spark, _current_scratch_folder(spark)).working_folder(
        "scope"
    ) as scope_dir:
        token = _scope.set(str(scope_dir))
        try:
            yield lambda result_df: outer_context.run(materialize, result_df, "result")
        finally:
            _scope.reset(token)


def _current_scratch_folder(spark: SparkSession) -> str:
    return _scope.get() or _scratch_root(spark.sparkContext, get_shared_folder(spark))


@functools.cache
def _scratch_root(context: SparkContext, shared: str) -> str:
    return str(
        SharedPath(SparkSession.active(), shared).new_temporary_folder(
            f"reelmart-{context.applicationId}"
        )
    )


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write `df` to scratch space and read it back, for results that are reused or feed the next loop iteration."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_measured(
    df: DataFrame, label: str = "step", **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and also return `n_rows` and the given metrics, observed during the write."""
    observation = Observation()
    metric_columns = [
        metric.alias(name) for name, metric in {"n_rows": count("*"), **metrics}.items()
    ]
    return materialize(df.observe(observation, *metric_columns), label), observation.get


def materialize_if_large(df: DataFrame, label: str = "step") -> DataFrame:
    """Materialize a reused DataFrame, unless its input is small enough that recomputing it is cheaper."""
    return df if has_small_input(df) else materialize(df, label)

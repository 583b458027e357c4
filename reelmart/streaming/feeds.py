"""File-based streaming sources, and helpers for writing streams to stored tables."""

import math
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from reelmart.runtime.files import SharedPath
from reelmart.runtime.scratch import scratch_scope
from reelmart.runtime.sizing import (
    SHUFFLE_PARTITIONS,
    estimate_input_bytes,
    partitions_for,
)
from reelmart.sinks.incremental import KeyedTable
from reelmart.sources.landing import delivery_glob

DEFAULT_BATCHES = 3

# Maximum on-disk input size per partition, in bytes, for which a backfill keeps its state on the heap.
MAX_HEAP_STATE_INPUT = 8 << 20
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, int], None]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class StreamingJob(Protocol):
    """A job with a dedicated folder, which holds its checkpoint and is the warehouse for its `live` tables.

    Output is exactly-once across restarts on the same folder. No job sets a watermark, because late rows must never
    be dropped; use the `ROCKSDB_STATE` settings for large jobs.
    """

    folder: str

    def writers(self, *streams: DataFrame) -> list[DataStreamWriter]:
        """Return unstarted writers. Pass them to `run_available_now`, or set your own trigger and start them."""

    def read(self) -> DataFrame:
        """Read the results stored so far."""


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)


def stream_landed_files(
    spark: SparkSession,
    landing: str,
    file_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the `path` and `n_bytes` of each `file_name` delivery in a landing folder, without opening the files."""
    reader = (
        _create_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    files = reader.options(
        recursiveFileLookup=True, pathGlobFilter=delivery_glob(file_name)
    ).load(landing)
    return files.select("path", col("length").alias("n_bytes"))


def replay_as_stream(
    table: DataFrame, folder: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay a stored table unchanged as a stream of about `batches` micro-batches, to backfill a job.

    The rows are split into files in `folder`. Files from an earlier call are reused, so a restarted job sees the same
    input.
    """
    spark = table.sparkSession
    if not SharedPath(spark, f"{folder}/_SUCCESS").exists():
        table.write.mode("overwrite").option(
            "maxRecordsPerFile", math.ceil(table.count() / batches)
        ).parquet(folder)
    n_files = len(spark.read.schema(table.schema).parquet(folder).inputFiles())
    return read_parquet_stream(
        spark, folder, table.schema, math.ceil(n_files / batches)
    )


def create_replay_session(
    table: DataFrame, heap_bytes: int = MAX_HEAP_STATE_INPUT
) -> SparkSession:
    """Clone the session for replaying a table, with a state store suited to the table's size.

    A streaming query's shuffle partition count is fixed at its first start, and every batch writes files for each
    partition, so small tables get fewer partitions. Large tables keep their state in RocksDB instead of on the heap.
    """
    spark = table.sparkSession
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    n_partitions = partitions_for(table)
    session.conf.set(SHUFFLE_PARTITIONS, n_partitions)
    if estimate_input_bytes(table) > n_partitions * heap_bytes:
        for key, value in ROCKSDB_STATE.items():
            session.conf.set(key, value)
    return session


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. The result must be written in update mode.

    `dropDuplicates` shuffles every duplicate of a row to one task, whereas partial aggregation combines duplicates
    before the shuffle. The current timestamp is fixed per batch, even on replay, so a row is new if its minimum and
    maximum batch timestamps are equal.
    """
    batch_time = col("_batch_time")
    grouped = stream.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg((F.min(batch_time) == F.max(batch_time)).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def create_foreach_batch_writer(
    stream: DataFrame, checkpoint: str, handler: BatchHandler
) -> DataStreamWriter:
    """Create a writer that passes each batch's new or updated rows to `handler`, which must be idempotent.

    A batch's scratch data is cleaned up when the batch ends.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            handler(batch, batch_id)

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
    )


def skip_merged_batches(table: KeyedTable, handler: BatchHandler) -> BatchHandler:
    """Wrap `handler` to skip batches already merged into `table`. They are still computed to restore Spark's state."""

    def process_if_new(batch: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_batch:
            handler(batch, batch_id)
        else:
            batch.write.format("noop").mode("append").save()
            table.show()

    return process_if_new


def run_available_now(writers: Iterable[DataStreamWriter]) -> None:
    """Run the writers concurrently on all currently available input, then stop."""
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()

"""Block-based CSV reader that parallelizes a single large file across many tasks.

Spark's CSV source reads a multiline file in a single task, drops blank lines, normalizes line endings inside quotes
and cannot number records. This module splits each file into fixed-size blocks instead. Whether a block starts inside a
quoted field depends on all preceding blocks, so a first pass computes each block's ending quote state for both
possible starting states, and a window function resolves the actual state (the conservative approach in Ge et al.,
"Speculative Distributed CSV Data Parsing for Big Data Analytics", SIGMOD 2019). Tasks only split text into fields;
validation and casting are left to Spark.
"""

import hashlib
import io
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    last,
    least,
    lit,
    lpad,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from reelmart.runtime.files import open_input_file
from reelmart.sources.csv_text import parse_block_records, ends_in_quotes, read_block

DEFAULT_BLOCK_BYTES = 8 << 20

_DIGEST_LANES = ("lane_0", "lane_1", "lane_2", "lane_3")
_UNPARSED_RECORD_TYPE = pa.struct(
    {"byte_start": pa.int64(), "byte_end": pa.int64(), "beginning": pa.binary()}
)


def split_into_blocks(files_df: DataFrame, block_bytes: int) -> DataFrame:
    """Explode a file listing into one row per block, with `block_start` and `block_end` byte offsets."""
    starts = sequence(
        lit(0).cast("bigint"), greatest(col("n_bytes") - 1, lit(0)), lit(block_bytes)
    )
    end = least(col("block_start") + block_bytes, "n_bytes")
    return files_df.withColumn("block_start", explode(starts)).withColumn(
        "block_end", end
    )


def with_quote_state(blocks_df: DataFrame) -> DataFrame:
    """Add `starts_in_quotes`, true if the block starts inside a quoted field. Each file's last block is not read."""
    non_final_df = blocks_df.where(col("block_end") < col("n_bytes")).select(
        "file_key", "path", "block_start", "block_end"
    )
    transitions_df = non_final_df.mapInArrow(
        _probe_quote_states,
        "file_key bigint, block_start bigint, if_outside boolean, if_inside boolean",
    )
    # Each block preserves, toggles or sets the quote state, so the state is the last value set XOR any later toggles.
    running_window = Window.partitionBy("file_key").orderBy("block_start")
    odd_flips = (
        count_if(col("if_outside") & ~col("if_inside")).over(running_window) % 2 == 1
    )
    base_state = when(
        col("if_outside") == col("if_inside"), col("if_outside") != col("odd_flips")
    )
    state = coalesce(
        last(base_state, ignorenulls=True).over(running_window), lit(False)
    ) != col("odd_flips")
    join_keys = ["file_key", "block_start"]
    states_df = transitions_df.withColumn("odd_flips", odd_flips).select(
        *join_keys, state.alias("starts_in_quotes")
    )
    return blocks_df.join(states_df, join_keys, "left").fillna(
        {"starts_in_quotes": False}
    )


def scan_blocks(blocks_df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Parse the records that start in each block.

    Returns `passthrough_columns`, `block_start`, the record's `position` in the block, and its `fields`. Each block's
    `n_fields` is the expected field count. An unparseable record has no fields, and `unsplit` holds its byte range.
    """
    block_columns = [*passthrough_columns, "block_start"]
    record_schema = from_arrow_schema(
        pa.schema(
            {
                "position": pa.int64(),
                "fields": pa.list_(pa.string()),
                "unsplit": _UNPARSED_RECORD_TYPE,
            }
        )
    )
    schema = StructType([*blocks_df.select(*block_columns).schema, *record_schema])
    input_df = blocks_df.select(
        *dict.fromkeys(
            [*block_columns, "path", "block_end", "starts_in_quotes", "n_fields"]
        )
    )
    return input_df.mapInArrow(partial(_scan, block_columns), schema)


def compute_file_digests(blocks_df: DataFrame) -> DataFrame:
    """Compute a 256-bit `digest` per `file_key` by XORing the SHA-256 hashes of each block's offset and bytes."""
    lanes_ddl = ", ".join(f"{lane} bigint" for lane in _DIGEST_LANES)
    ranges_df = blocks_df.select("file_key", "path", "block_start", "block_end")
    hashes_df = ranges_df.mapInArrow(_hash, f"file_key bigint, {lanes_ddl}")
    digest = concat(*[lpad(F.hex(bit_xor(lane)), 16, "0") for lane in _DIGEST_LANES])
    return hashes_df.groupBy("file_key").agg(digest.alias("digest"))


def _open(path: str) -> io.BufferedReader:
    return io.BufferedReader(open_input_file(path))


def _probe_quote_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        end_states = {"if_outside": [], "if_inside": []}
        for block in batch.to_pylist():
            with _open(block["path"]) as stream:
                _, text = read_block(stream, block["block_start"], block["block_end"])
            end_states["if_outside"].append(ends_in_quotes(text, False))
            end_states["if_inside"].append(ends_in_quotes(text, True))
        yield pa.record_batch(
            {
                "file_key": batch["file_key"],
                "block_start": batch["block_end"],
                **end_states,
            }
        )


def _scan(
    kept: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, block in enumerate(batch.to_pylist()):
            with _open(block["path"]) as stream:
                fields, unparsed = parse_block_records(
                    stream,
                    block["block_start"],
                    block["block_end"],
                    block["starts_in_quotes"],
                    block["n_fields"],
                )
            if not block["block_start"] and not len(fields):
                # Treat an empty file as having a header with no columns.
                fields = pa.array([[]], fields.type)
            passthrough_batch = batch.select(kept).take(np.full(len(fields), index))
            indexed_batch = passthrough_batch.append_column(
                "position", pa.array(np.arange(len(fields)))
            )
            # `view` skips validation, so invalid UTF-8 reaches Spark and is reported there.
            records = indexed_batch.append_column(
                "fields", fields.view(pa.list_(pa.string()))
            )
            unparsed_tail = pa.array(
                [unparsed] if unparsed else [], _UNPARSED_RECORD_TYPE
            )
            null_padding = pa.nulls(
                len(fields) - len(unparsed_tail), _UNPARSED_RECORD_TYPE
            )
            yield records.append_column(
                "unsplit", pa.concat_arrays([null_padding, unparsed_tail])
            )


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = []
        for block in batch.to_pylist():
            with open_input_file(block["path"]) as stream:
                data = stream.read_at(
                    block["block_end"] - block["block_start"], block["block_start"]
                )
            digests.append(
                hashlib.sha256(block["block_start"].to_bytes(8) + data).digest()
            )
        lanes = (
            np.frombuffer(b"".join(digests), "<i8").reshape(-1, len(_DIGEST_LANES)).T
        )
        yield pa.record_batch(
            {"file_key": batch["file_key"], **dict(zip(_DIGEST_LANES, lanes))}
        )

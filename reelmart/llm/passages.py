"""Shared logic for both duplicate-passage searches: find each passage's first occurrence and remove later copies.

Each task compares word windows locally and emits span records, called *claims*. A record flagged `IS_LOST` is a
confirmed duplicate: the task has already seen the span in an earlier document. Any other record is a candidate: a
window that came first within the task but may still duplicate one from another task. With this map-side deduplication,
even a passage found in a third of all documents reaches the shuffle once per batch. Spark partitions the records by the
hash of their words, and each bucket's task finds the first document containing each window. A second shuffle groups
the duplicate spans by document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    count,
    flatten,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    transform,
    when,
    zip_with,
)

from reelmart.llm.corpus import DOC_KEY_COLUMNS, text_column, with_findings
from reelmart.llm.expressions import let, index_range
from reelmart.llm.word_arrays import (
    HASH_BASES,
    Words,
    build_list_array,
    find_runs,
    splitmix64_finalize,
)
from reelmart.runtime.sizing import partitions_for

# Row indices of the span matrix, which has one column per record. The document key occupies the last rows.
BUCKET, DIGEST, IS_LOST, START, LENGTH, DOC_ID = range(6)
PACKET_SCHEMA = "bucket int, n_claims int, claims binary"

# This much text yields at most four million windows, typically a third of that, which bounds memory per bucket task.
_TEXT_BYTES_PER_BUCKET = 8 << 20
_SPANS_PER_CHUNK = 1_500_000
_WORD_WITH_SPACE = r"\s*\S+\s*"


@dataclass(frozen=True)
class Contest:
    """Partitioning scheme for a corpus's span records: the document `key` columns and the number of buckets."""

    key: tuple[str, ...]
    n_buckets: int

    @classmethod
    def among(cls, texts: DataFrame) -> "Contest":
        by_id = texts.groupBy("doc_id").agg(
            F.sum(octet_length("text")).alias("n_bytes"), count("*").alias("n")
        )
        n_bytes, max_rows_per_id = by_id.agg(F.sum("n_bytes"), F.max("n")).first()
        n_buckets = max(
            partitions_for(texts), (n_bytes or 0) // _TEXT_BYTES_PER_BUCKET + 1
        )
        return cls(
            ("doc_id",) if max_rows_per_id == 1 else tuple(DOC_KEY_COLUMNS), n_buckets
        )

    def claims(
        self,
        batch: pa.RecordBatch,
        words: Words,
        width: int,
        is_duplicate: np.ndarray,
        is_candidate: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's row index in the batch and the span matrix, given two masks over `words.windows(width)`.

        The bucket comes from a second hash, so a window can only collide with another in the same bucket. The
        collision probability is one in 10^13 regardless of corpus size.
        """
        rows, positions = words.windows(width)
        duplicates = np.flatnonzero(is_duplicate)
        run_starts, n_windows = find_runs(
            positions[duplicates] - np.arange(len(duplicates)), rows[duplicates]
        )
        selected = np.concatenate(
            [duplicates[run_starts], np.flatnonzero(is_candidate)]
        )
        rows, positions, lengths = (
            rows[selected],
            positions[selected],
            np.full(len(selected), width),
        )
        lengths[: len(run_starts)] += n_windows - 1
        digest, bucket_hash = (
            words.hashes(positions, width, base).view(np.int64) for base in HASH_BASES
        )
        key = [batch[name].to_numpy()[rows] for name in self.key]
        bucket = np.where(
            is_duplicate[selected], self._home(key[0]), bucket_hash % self.n_buckets
        )
        return rows, np.stack(
            [
                bucket,
                digest,
                is_duplicate[selected],
                positions - words.offsets[rows],
                lengths,
                *key,
            ]
        )

    def stretches(self, packets: DataFrame) -> DataFrame:
        """Find duplicates across tasks and merge them into maximal `spans` of word positions per document."""
        output_schema = ", ".join(
            [
                *(f"{name} long" for name in self.key),
                "spans array<struct<start: int, end: int>>",
            ]
        )
        duplicates = packets.repartitionById(self.n_buckets, col("bucket")).mapInArrow(
            self._settle, PACKET_SCHEMA
        )
        return duplicates.repartitionById(self.n_buckets, col("bucket")).mapInArrow(
            self._merge, output_schema
        )

    def _home(self, doc_id: np.ndarray) -> np.ndarray:
        """Return the bucket for a document's duplicate spans.

        Confirmed duplicates need no further comparison, so they are bucketed by id to avoid skew from common passages.
        """
        return (
            splitmix64_finalize(doc_id.astype(np.uint64)).view(np.int64)
            % self.n_buckets
        )

    def _settle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit duplicates chunk by chunk, retaining only one document's records per window, however common it is."""
        earliest = np.empty((DOC_ID + len(self.key), 0), np.int64)
        for chunk in _iter_span_chunks(batches, len(earliest)):
            spans = np.hstack([earliest, *chunk])
            is_duplicate = (spans[IS_LOST] == 1) | is_duplicate_occurrence(
                spans[DIGEST], spans[DOC_ID]
            )
            earliest = spans.compress(~is_duplicate, axis=1)
            duplicates = spans.compress(is_duplicate, axis=1)
            duplicates[BUCKET], duplicates[DIGEST] = self._home(duplicates[DOC_ID]), 0
            yield pack_spans_by_bucket(duplicates)

    def _merge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = np.empty((DOC_ID + len(self.key), 0), np.int64)
        for chunk in _iter_span_chunks(batches, len(merged)):
            merged = _merge_overlapping_spans(np.hstack([merged, *chunk]))
        run_starts, counts = find_runs(*merged[DOC_ID:])
        bounds = [
            values.astype(np.int32)
            for values in (merged[START], merged[START] + merged[LENGTH])
        ]
        spans = build_list_array(
            counts, pa.StructArray.from_arrays(bounds, ["start", "end"])
        )
        yield pa.record_batch(
            dict(zip(self.key, merged[DOC_ID:, run_starts])) | {"spans": spans}
        )


def is_duplicate_occurrence(passage: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Return a mask of the occurrences whose passage also appears in a document with a smaller id."""
    encoded = pa.array(passage).dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_id = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, codes, doc_id)
    return doc_id > min_doc_id[codes]


def pack_spans_by_bucket(spans: np.ndarray) -> pa.RecordBatch:
    """Pack span records into one `PACKET_SCHEMA` row per bucket.

    With columnar compression a record takes ten bytes, compared with seventeen as a row.
    """
    buckets = spans[BUCKET].astype(np.min_scalar_type(spans[BUCKET].max(initial=0)))
    spans = spans.take(np.argsort(buckets, kind="stable"), axis=1)
    run_starts, counts = find_runs(spans[BUCKET])
    packed = pa.array(
        [
            _compress_spans(spans[:, start : start + n])
            for start, n in zip(run_starts, counts)
        ],
        pa.binary(),
    )
    columns = [
        spans[BUCKET, run_starts].astype(np.int32),
        counts.astype(np.int32),
        packed,
    ]
    return pa.record_batch(columns, names=["bucket", "n_claims", "claims"])


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans by document and position, and merge those that overlap or are adjacent."""
    spans = spans.take(np.lexsort([spans[START], *spans[DOC_ID:]]), axis=1)
    counts = find_runs(*spans[DOC_ID:])[1]
    # Offset each document into its own position range, so a single running maximum works across all of them.
    start = spans[START] + np.repeat(np.arange(len(counts)) << 32, counts)
    max_end = np.maximum.accumulate(start + spans[LENGTH])
    run_starts, n_merged = find_runs(np.cumsum(start > np.roll(max_end, 1)))
    merged = spans.take(run_starts, axis=1)
    merged[LENGTH] = max_end[run_starts + n_merged - 1] - start[run_starts]
    return merged


def _iter_span_chunks(
    batches: Iterator[pa.RecordBatch], n_fields: int
) -> Iterator[list[np.ndarray]]:
    chunk, n_spans = [], 0
    for packet in (packet for batch in batches for packet in batch.to_pylist()):
        chunk.append(_decompress_spans(packet, n_fields))
        if (n_spans := n_spans + packet["n_claims"]) >= _SPANS_PER_CHUNK:
            yield chunk
            chunk, n_spans = [], 0
    yield chunk


def _compress_spans(spans: np.ndarray) -> bytes:
    byte_planes = spans.view(np.uint8).reshape(len(spans), -1, 8).transpose(0, 2, 1)
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _decompress_spans(packet: dict, n_fields: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packet["claims"], 8 * n_fields * packet["n_claims"], "zstd"),
        np.uint8,
    )
    return (
        byte_planes.reshape(n_fields, 8, -1)
        .transpose(0, 2, 1)
        .copy()
        .view(np.int64)[:, :, 0]
    )


def remove_spans(docs: DataFrame, duplicate_spans: DataFrame) -> DataFrame:
    """Remove the materialized `duplicate_spans` from each document's `text`, adding `removed_spans` and `n_removed`."""

    def build_output_columns(finding: Column) -> dict[str, Column]:
        spans = coalesce(finding["spans"], array())
        return {
            "text": when(finding.isNull(), text_column()).otherwise(
                _text_outside_spans(text_column(), spans)
            ),
            "removed_spans": spans,
            "n_removed": aggregate(
                spans,
                lit(0).cast("long"),
                lambda acc, span: acc + span["end"] - span["start"],
            ),
        }

    return with_findings(docs, duplicate_spans, build_output_columns)


def _text_outside_spans(text: Column, spans: Column) -> Column:
    """Concatenate the words outside the spans, preserving each word's trailing whitespace."""

    def concat_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        indices = flatten(
            zip_with(starts, ends, lambda start, end: index_range(end, start))
        )
        return concat_ws("", transform(indices, lambda i: words[i]))

    return let(
        regexp_extract_all(text, lit(_WORD_WITH_SPACE), 0), concat_remaining_words
    )

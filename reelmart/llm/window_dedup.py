"""Substring deduplication using Rabin-Karp hashes of sliding word windows."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from reelmart.llm.corpus import select_keyed_texts, working_space
from reelmart.llm.passages import (
    PACKET_SCHEMA,
    Contest,
    remove_spans,
    is_duplicate_occurrence,
    pack_spans_by_bucket,
)
from reelmart.llm.word_arrays import Words, chunk_batches


def remove_repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also appears in a document with a smaller `doc_id`.

    Tasks hash all windows and resolve duplicates within each batch; Spark shuffles the remaining hashes to find the
    first document containing each. Duplicate windows are merged into maximal intervals. Windows are compared on the
    original input, before any removal, and matching is sensitive to case and punctuation.

    Returns the documents with the deduplicated `text`, `removed_spans` (zero-based word positions, end exclusive) and
    `n_removed`. Null, empty and short texts are unchanged, as are passages repeated only within one document. Rows that
    share an id are not deduplicated against each other, and rows with a null id are excluded from matching. See the
    package docstring for the handling of duplicate rows, empty tables and other columns.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    with working_space(docs) as persist_result:
        texts = select_keyed_texts(docs).filter(isnotnull("doc_id"))
        contest = Contest.among(texts)
        packed_spans = texts.mapInArrow(
            partial(_hash_windows, window=window, contest=contest), PACKET_SCHEMA
        )
        duplicate_spans = persist_result(contest.stretches(packed_spans))
    return remove_spans(docs, duplicate_spans)


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window: int, contest: Contest
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        words = Words.of(chunk["text"])
        text_idx, starts = words.windows(window)
        is_duplicate = is_duplicate_occurrence(
            words.hashes(starts, window), chunk["doc_id"].to_numpy()[text_idx]
        )
        yield pack_spans_by_bucket(
            contest.claims(chunk, words, window, is_duplicate, ~is_duplicate)[1]
        )

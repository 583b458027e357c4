"""Deduplication of long repeated passages with a sparse suffix array.

Only suffixes that start at a minimizer are retained (Roberts et al., 2004; Grabowski and Raniszewski, 2015). The
minimizer of a word window is the position of its smallest seed hash. It depends only on the window's content, so two
copies of a passage retain the same suffixes, and sampling about one position in sixteen finds every duplicate.

Spark sorts the suffixes into buckets by seed. Each task then sorts within its buckets, compares adjacent suffixes word
by word and extends their matches in both directions.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, count, isnotnull, pmod, struct

from reelmart.llm.corpus import DOC_KEY_COLUMNS, select_keyed_texts, working_space
from reelmart.llm.passages import (
    PACKET_SCHEMA,
    START,
    Contest,
    remove_spans,
    is_duplicate_occurrence,
    pack_spans_by_bucket,
)
from reelmart.llm.word_arrays import (
    Words,
    chunk_batches,
    build_list_array,
    lengths_to_offsets,
    find_runs,
)
from reelmart.runtime.scratch import materialize

# A suffix represents the windows that have it as their minimizer. They span a context of `n_words` words, `lead` of
# which precede the suffix. `places` lists the context's start positions in the document; periodic text has several.
_SUFFIX_SCHEMA = (
    "doc_id long, variant long, seed long, lead int, n_words int, places array<int>"
)
_CONTEXT_SCHEMA = "doc_id long, variant long, seed long, part int, is_split boolean, lead int, places array<int>, text string"
_CONTEXTS_PER_BATCH = 10_000


def remove_repeats_by_suffix_array(
    docs: DataFrame, min_words: int = 50, seed_words: int = 20, bucket_size: int = 1_000
) -> DataFrame:
    """Remove passages of at least `min_words` words that also appear verbatim in a document with a smaller `doc_id`.

    `seed_words` and `bucket_size` only affect performance. Shorter seeds retain fewer suffixes but produce more chance
    matches. A seed with more than `bucket_size` suffixes is split into sub-buckets that are sorted separately, and an
    extra shuffle then compares the first occurrences of a passage across sub-buckets.

    Returns the documents with the deduplicated `text`, `removed_spans` (maximal ranges of zero-based word positions,
    end exclusive) and `n_removed`. Null, empty and short texts are unchanged, as are passages repeated only within one
    document. Rows that share an id are not deduplicated against each other, and rows with a null id are excluded from
    matching. See the package docstring for the handling of duplicate rows, empty tables and other columns.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError("a seed has at least one word and at most min_words")
    with working_space(docs) as persist_result:
        texts = select_keyed_texts(docs).filter(isnotnull("doc_id"))
        retain = partial(_retain_suffixes, min_words=min_words, seed_words=seed_words)
        suffixes = materialize(texts.mapInArrow(retain, _SUFFIX_SCHEMA), "suffixes")
        contest = Contest.among(texts)
        compare = partial(
            _compare_suffixes,
            min_words=min_words,
            seed_words=seed_words,
            contest=contest,
        )
        packed_spans = (
            texts.dropDuplicates(DOC_KEY_COLUMNS)
            .join(_with_shared_seed(suffixes, bucket_size), DOC_KEY_COLUMNS)
            .mapInArrow(_read_contexts, _CONTEXT_SCHEMA)
            .repartition("seed", "part")
            .sortWithinPartitions("seed", "part")
            .mapInArrow(compare, PACKET_SCHEMA)
        )
        duplicate_spans = persist_result(contest.stretches(packed_spans))
    return remove_spans(docs, duplicate_spans)


def _with_shared_seed(suffixes: DataFrame, bucket_size: int) -> DataFrame:
    """Collect each document's `suffixes` whose seed also occurs in another document, and assign each a sub-bucket."""
    seed_stats = suffixes.groupBy("seed").agg(
        ceil(count("*") / bucket_size).cast("int").alias("n_parts"),
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
    )
    shared_seeds = materialize(
        seed_stats.filter("is_shared").drop("is_shared"), "seeds"
    )
    salt = pmod(F.hash(*DOC_KEY_COLUMNS, "places"), col("n_parts")).alias("part")
    suffix = struct(
        "seed",
        salt,
        (col("n_parts") > 1).alias("is_split"),
        "lead",
        "places",
        "n_words",
    )
    return materialize(
        suffixes.join(shared_seeds, "seed")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_set(suffix).alias("suffixes"))
    )


def _retain_suffixes(
    batches: Iterator[pa.RecordBatch], min_words: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        words = Words.of(chunk["text"])
        text_idx, starts = words.windows(min_words)
        if not len(starts):
            continue
        seed_hashes = words.hashes(
            np.arange(len(words.codes) - seed_words + 1), seed_words
        )
        minimizers = _minimizer_positions(seed_hashes, min_words - seed_words + 1)[
            starts
        ]
        run_starts, n_windows = find_runs(minimizers)
        text_idx, starts, minimizers, n_words = (
            text_idx[run_starts],
            starts[run_starts],
            minimizers[run_starts],
            n_windows + min_words - 1,
        )

        context_hashes = words.hashes(starts, n_words)
        order = np.lexsort([context_hashes, text_idx])
        run_starts, n_occurrences = find_runs(text_idx[order], context_hashes[order])
        distinct_idx = order[run_starts]
        yield pa.record_batch(
            {name: chunk[name].take(text_idx[distinct_idx]) for name in DOC_KEY_COLUMNS}
            | {
                "seed": seed_hashes[minimizers[distinct_idx]].view(np.int64),
                "lead": (minimizers - starts)[distinct_idx].astype(np.int32),
                "n_words": n_words[distinct_idx].astype(np.int32),
                "places": build_list_array(
                    n_occurrences,
                    (starts - words.offsets[text_idx])[order].astype(np.int32),
                ),
            }
        )


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each window of `width` hashes, by upper 32 bits and leftmost on ties."""
    index_mask = np.uint64(2**32 - 1)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & index_mask).astype(np.int64)


def _read_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each document's `suffixes` into one row per suffix, with its context words as `text`."""
    for chunk in chunk_batches(batches):
        words = Words.of(chunk["text"])
        suffix_lists = chunk["suffixes"]
        parent_idx, suffixes = (
            suffix_lists.value_parent_indices().to_numpy(),
            suffix_lists.flatten(),
        )
        for offset in range(0, len(suffixes), _CONTEXTS_PER_BATCH):
            text_idx, suffix_batch = (
                column[offset : offset + _CONTEXTS_PER_BATCH]
                for column in (parent_idx, suffixes)
            )
            starts = (
                words.offsets[text_idx]
                + pc.list_element(suffix_batch.field("places"), 0).to_numpy()
            )
            yield pa.record_batch(
                {name: chunk[name].take(text_idx) for name in DOC_KEY_COLUMNS}
                | {
                    name: suffix_batch.field(name)
                    for name in ("seed", "part", "is_split", "lead", "places")
                }
                | {
                    "text": words.passages(
                        starts, suffix_batch.field("n_words").to_numpy()
                    )
                }
            )


def _compare_suffixes(
    batches: Iterator[pa.RecordBatch], min_words: int, seed_words: int, contest: Contest
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows. Two suffixes share a window if their left and right matches together cover it."""
    max_lead = min_words - seed_words
    for batch in _align_batches_to_buckets(batches):
        words = Words.of(batch["text"])
        lead = batch["lead"].to_numpy()
        doc_id = batch["doc_id"].to_numpy()
        forward_array = _SuffixArray(words, lead[:, None] + np.arange(min_words))
        reverse_array = _SuffixArray(words, lead[:, None] - np.arange(max_lead + 1))

        window_offsets = lengths_to_offsets(words.sizes - min_words + 1)
        is_duplicate = np.zeros(window_offsets[-1], bool)
        for n_left in range(max_lead + 1):
            rows = np.flatnonzero(
                (lead >= n_left) & (words.sizes - lead >= min_words - n_left)
            )
            passage_ids = (
                forward_array.matching(min_words - n_left)[rows] * len(lead)
                + reverse_array.matching(n_left + 1)[rows]
            )
            is_duplicate[window_offsets[rows] + lead[rows] - n_left] = (
                is_duplicate_occurrence(passage_ids, doc_id[rows])
            )

        is_split = np.repeat(
            batch["is_split"].to_numpy(zero_copy_only=False), np.diff(window_offsets)
        )
        row_idx, spans = contest.claims(
            batch, words, min_words, is_duplicate, is_split & ~is_duplicate
        )
        context_starts = batch["places"].take(row_idx)
        spans = spans.take(context_starts.value_parent_indices().to_numpy(), axis=1)
        spans[START] += context_starts.flatten().to_numpy()
        yield pack_spans_by_bucket(spans)


class _SuffixArray:
    """A suffix array with longest common prefix (LCP) lengths. Text `i` is read at the positions in `places[i]`."""

    def __init__(self, words: Words, places: np.ndarray):
        in_bounds = (places >= 0) & (places < words.sizes[:, None])
        codes = np.where(
            in_bounds,
            words.codes.take(words.offsets[:-1, None] + places, mode="clip"),
            -1,
        )
        self._order = np.argsort(codes.view(f"V{codes[0].nbytes}").ravel())
        matches_previous = codes[self._order[1:]] == codes[self._order[:-1]]
        self._common = np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1)

    def matching(self, n_words: int) -> np.ndarray:
        """Return a group id per suffix. Suffixes share an id if and only if their first `n_words` words match."""
        group_ids = np.empty(len(self._order), np.int64)
        group_ids[self._order] = lengths_to_offsets(self._common < n_words)
        return group_ids


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no (`seed`, `part`) group is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = find_runs(
            batch["seed"].to_numpy(), batch["part"].to_numpy()
        )[0][-1]
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending

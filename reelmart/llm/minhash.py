"""Compute shingle sets, their intersections and one-permutation MinHash LSH bands for batches of texts.

All shingles are hashed with a single function whose range is split into bins, each keeping its minimum (Li, Owen and
Zhang, 2012). An empty bin copies the value of the first non-empty bin in its own probe sequence, which is the optimal
densification of Shrivastava (2017). Two sets then match in a bin with probability equal to their Jaccard similarity.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelmart.llm.word_arrays import (
    Words,
    chunk_batches,
    build_list_array,
    lengths_to_offsets,
    ranges,
    find_runs,
    splitmix64_finalize,
)

SKETCH_COLUMNS = "n_shingles long, digest binary, bands array<long>"
SET_COLUMN = "shingles array<long>"

_COLUMNS_PER_CHUNK = 4_096


def sketch_texts(
    batches: Iterator[pa.RecordBatch], shingle_words: int, n_bands: int, band_rows: int
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with `SKETCH_COLUMNS`: the size, 128-bit digest and LSH band keys of its shingle set."""
    for chunk in chunk_batches(batches):
        hashes, sizes = shingle_sets(chunk["text"], shingle_words)
        bins = signatures(hashes, sizes[sizes > 0], n_bands * band_rows).reshape(
            -1, band_rows, n_bands
        )
        band_keys = np.arange(n_bands, dtype=np.uint64)
        for row in range(band_rows):
            band_keys = splitmix64_finalize(band_keys + bins[:, row])
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(lengths_to_offsets(sizes))
        ]
        bands = build_list_array(
            (sizes > 0) * n_bands, band_keys.ravel().view(np.int64)
        )
        yield _replace_text_column(
            chunk, n_shingles=sizes, digest=pa.array(digests, pa.binary()), bands=bands
        )


def shingle_texts(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with `SET_COLUMN`, its distinct shingle hashes."""
    for chunk in chunk_batches(batches):
        hashes, sizes = shingle_sets(chunk["text"], shingle_words)
        yield _replace_text_column(
            chunk, shingles=build_list_array(sizes, hashes.view(np.int64))
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text."""
    words = Words.of(pc.ascii_lower(texts))
    widths = np.minimum(words.sizes, shingle_words)
    counts = np.where(widths > 0, words.sizes - widths + 1, 0)
    text_idx, word_idx = ranges(words.offsets[:-1], counts)
    hashes = words.hashes(word_idx, widths[text_idx])
    for start, end in pairwise(lengths_to_offsets(counts)):
        hashes[start:end].sort()
    distinct_idx = find_runs(text_idx, hashes)[0]
    return hashes[distinct_idx], np.bincount(
        text_idx[distinct_idx], minlength=len(texts)
    )


def signatures(hashes: np.ndarray, sizes: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute a MinHash signature of `n_bins` values for each set. Sets must be sorted and non-empty."""
    shift = np.uint64(32)
    bin_idx = np.repeat(np.arange(len(sizes)) * n_bins, sizes) + (
        (hashes >> shift) * np.uint64(n_bins) >> shift
    ).astype(int)
    min_idx = find_runs(bin_idx)[0]
    minima = np.zeros(len(sizes) * n_bins, np.uint64)
    is_filled = np.zeros(len(sizes) * n_bins, bool)
    minima[bin_idx[min_idx]], is_filled[bin_idx[min_idx]] = hashes[min_idx], True

    empty_bins = np.flatnonzero(~is_filled)
    for attempt in count(1):
        if not len(empty_bins):
            return minima.reshape(-1, n_bins)
        probes = splitmix64_finalize(
            np.arange(attempt * n_bins, (attempt + 1) * n_bins, dtype=np.uint64)
        ) % np.uint64(n_bins)
        probed_bins = (
            empty_bins + (probes.astype(int) - np.arange(n_bins))[empty_bins % n_bins]
        )
        is_hit = is_filled[probed_bins]
        minima[empty_bins[is_hit]] = minima[probed_bins[is_hit]]
        empty_bins = empty_bins[~is_hit]


def link_unmatched_rows(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare each `is_straggler` row with all rows and link labels whose `shingles` meet the Jaccard `threshold`.

    Emits at most one outgoing edge (a, b) per label, regardless of how many pairs are similar.
    """
    sets = tile["shingles"].combine_chunks()
    unmatched_idx = np.flatnonzero(tile["is_straggler"].to_numpy())
    labels, label_idx = np.unique(tile["label"].to_numpy(), return_inverse=True)
    sizes = sets.value_lengths().to_numpy()
    intersection = _intersection_sizes(sets, unmatched_idx)
    union = sizes[unmatched_idx, None] + sizes - intersection
    src, dst = np.nonzero(
        intersection * threshold.denominator >= union * threshold.numerator
    )
    src = label_idx[unmatched_idx[src]]
    dst = label_idx[dst]
    root = np.arange(len(labels))
    while (root[src] != root[dst]).any():
        min_root = np.minimum(root[src], root[dst])
        np.minimum.at(root, np.concatenate([src, dst]), np.tile(min_root, 2))
        root = root[root]
    is_merged = root != np.arange(len(labels))
    return pa.table({"a": labels[is_merged], "b": labels[root[is_merged]]})


def _intersection_sizes(sets: pa.ListArray, query_idx: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between the sets at `query_idx` and all sets by multiplying incidence matrices."""
    set_idx = sets.value_parent_indices().to_numpy()
    values = sets.flatten().to_numpy()
    order = np.argsort(values)
    run_starts, run_lengths = find_runs(values[order])
    column_idx, positions = ranges(
        run_starts[run_lengths > 1], run_lengths[run_lengths > 1]
    )
    intersection = np.zeros((len(query_idx), len(sets)), np.int64)
    for start, length in zip(*find_runs(column_idx // _COLUMNS_PER_CHUNK)):
        chunk_columns = column_idx[start : start + length] % _COLUMNS_PER_CHUNK
        incidence = np.zeros((len(sets), chunk_columns[-1] + 1), np.float32)
        incidence[set_idx[order[positions[start : start + length]]], chunk_columns] = 1
        intersection += (incidence[query_idx] @ incidence.T).astype(np.int64)
    return intersection


def _replace_text_column(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name] for name in batch.schema.names if name != "text"} | columns
    )

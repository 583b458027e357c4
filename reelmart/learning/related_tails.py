"""Array representation of films' feature prefixes, and their assignment to comparison tiles within a task."""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

SIDE_COUNTS_SCHEMA = "trait long, n_seeking long, n_offered long"


def spans(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the given ranges, returning the range index and the position of every element."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + lengths - np.cumsum(lengths))[range_idx],
    )


def places(*keys: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of equal keys."""
    row_idx = np.arange(len(keys[0]))
    is_run_start = np.zeros(len(keys[0]), bool)
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return row_idx - np.maximum.accumulate(row_idx * is_run_start)


def iter_key_runs(*keys: np.ndarray) -> Iterator[slice]:
    """Iterate over the runs of equal keys as slices."""
    starts = np.flatnonzero(places(*keys) == 0).tolist()
    return map(slice, starts, [*starts[1:], len(keys[0])])


class FilmFeatureBatch:
    """The flattened feature lists (`traits`) of a batch of films, with the films in tie-break order.

    Each film has an `id`, a `rating`, a score threshold (`bar`) and (`weight`, `trait`) entries, most frequent first.
    An index into the flattened arrays also identifies the prefix of the film's features that ends there.
    """

    def __init__(self, films: pa.Table):
        # Nulls sort last.
        self.films = films.sort_by(
            [("rating", "descending"), ("id", "ascending")]
        ).combine_chunks()
        feature_lists = self.films["traits"].combine_chunks()
        self.entries = feature_lists.flatten()
        self.film = feature_lists.value_parent_indices().to_numpy()
        self.ids, self.bars = (
            self.films[name].to_numpy().astype(np.int64) for name in ("id", "bar")
        )
        self.trait, self.weight = (
            self.entries.field(name).to_numpy() for name in ("trait", "weight")
        )
        self.n_commoner, self.hash = places(self.film), pd.util.hash_array(self.trait)
        self.tail_weight = self._summed(self.weight.astype(np.int64))

    def _summed(self, values: np.ndarray) -> np.ndarray:
        totals = np.cumsum(values)
        return totals - (totals - values)[np.arange(len(values)) - self.n_commoner]

    def commoner(self, prefix_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the `spans` of the given prefixes, excluding the last (rarest) feature of each."""
        return spans(
            prefix_idx - self.n_commoner[prefix_idx], self.n_commoner[prefix_idx]
        )

    def tie_winners(self, prefix_idx: np.ndarray, k: int) -> np.ndarray:
        """Return the first `k` + 1 indices from each group of identical prefixes."""
        keys = (
            self._summed(self.hash)[prefix_idx],
            self.tail_weight[prefix_idx],
            self.trait[prefix_idx],
        )
        order = np.lexsort(keys)
        return np.sort(prefix_idx[order[places(*(key[order] for key in keys)) <= k]])

    def sides(self, min_weight: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate and query prefix indices for features weighing at least `min_weight`, and a query mask."""
        prefix_idx = np.flatnonzero(self.weight >= min_weight)
        return concat_candidates_and_queries(
            self.tie_winners(prefix_idx, k),
            prefix_idx[
                self.tail_weight[prefix_idx] >= self.bars[self.film[prefix_idx]]
            ],
        )


def concat_candidates_and_queries(
    candidates: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidates followed by the queries, and a boolean mask marking the queries."""
    return np.concatenate([candidates, queries]), np.repeat(
        [False, True], [len(candidates), len(queries)]
    )


def iter_film_batches(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[FilmFeatureBatch]:
    """Yield a task's films in batches of roughly `batch_size`."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= batch_size:
            yield FilmFeatureBatch(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield FilmFeatureBatch(pa.Table.from_batches(buffer))


def count_sides(
    batch: FilmFeatureBatch, min_weight: int, max_weight: int, k: int
) -> pa.RecordBatch:
    """Count the queries and candidates per feature in the weight range, as `SIDE_COUNTS_SCHEMA` rows."""
    prefix_idx, is_query = batch.sides(min_weight, k)
    in_range = batch.weight[prefix_idx] <= max_weight
    feature_ids, feature_idx = np.unique(
        batch.trait[prefix_idx[in_range]].astype(np.int64), return_inverse=True
    )
    counts = [
        np.bincount(feature_idx[side_mask[in_range]], minlength=len(feature_ids))
        for side_mask in (is_query, ~is_query)
    ]
    return pa.record_batch([feature_ids, *counts], ["trait", "n_seeking", "n_offered"])


def assign_tiles_to_buckets(
    batch: FilmFeatureBatch,
    min_weight: int,
    k: int,
    grids: Mapping[int, tuple[int, int]],
    n_buckets: int,
) -> Iterator[tuple[int, pa.Table]]:
    """Yield (bucket, films), flagging each feature as a query (`seeks`) or candidate (`offered`) in that bucket.

    A feature has a single tile unless `grids` gives it a height and width. In that case queries are replicated across a
    grid row and candidates across a column, so that every pair shares a tile. A film is sent to each bucket only once,
    however many of its tiles it is assigned to.
    """
    prefix_idx, is_query = batch.sides(min_weight, k)
    height, width = np.array([*grids.values(), (1, 1)])[
        pd.Index(grids, np.int64).get_indexer(batch.trait[prefix_idx])
    ].T
    film_hash = (pd.util.hash_array(batch.ids) >> 1).astype(np.int64)[
        batch.film[prefix_idx]
    ]
    first_tile = np.where(is_query, film_hash % height * width, film_hash % width)
    stride = np.where(is_query, 1, width)
    source_idx, step = spans(
        np.zeros_like(prefix_idx), np.where(is_query, width, height)
    )
    prefix_idx = prefix_idx[source_idx]
    is_query = is_query[source_idx]
    tile = first_tile[source_idx] + step * stride[source_idx]
    bucket = ((batch.hash[prefix_idx] % n_buckets).astype(np.int64) + tile) % n_buckets

    order = np.argsort(bucket * len(batch.film) + prefix_idx)
    films = batch.films.drop_columns("traits")
    for run in iter_key_runs(bucket[order]):
        assignments = order[run]
        longest_prefixes = prefix_idx[assignments][
            np.diff(batch.film[prefix_idx[assignments]], append=-1) != 0
        ]
        lengths = batch.n_commoner[longest_prefixes] + 1
        _, entry_idx = spans(longest_prefixes + 1 - lengths, lengths)
        role_flags = np.zeros((2, len(entry_idx)), bool)
        role_flags[
            is_query[assignments].astype(int),
            np.searchsorted(entry_idx, prefix_idx[assignments]),
        ] = True
        columns = {
            "weight": batch.weight[entry_idx],
            "trait": batch.trait[entry_idx],
            "offered": role_flags[0],
            "seeks": role_flags[1],
        }
        entries = pa.StructArray.from_arrays(columns.values(), list(columns))
        feature_lists = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(lengths)), entries
        )
        yield bucket[assignments[0]], films.take(
            batch.film[longest_prefixes]
        ).append_column("traits", feature_lists)

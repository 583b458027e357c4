"""Per-task tile search: score query films against the candidates that share a feature, and keep the top-k matches."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from reelmart.learning.related_tails import (
    FilmFeatureBatch,
    concat_candidates_and_queries,
    places,
    iter_key_runs,
    spans,
)

TOP_MATCHES_SCHEMA = "id long, related_id long, rating double, score long, n_shared_traits int, place int"
_MATCH_COLUMNS = ["id", "related_id", "rating", "score", "n_shared_traits"]
# Tuning constants that do not affect results: the number of array elements allocated per chunk, and the estimated
# per-film cost (in pair comparisons) of splitting a group, indexed by the film's number of remaining features.
_CHUNK_SIZE = 1 << 19
_SPLIT_COST = 8 * 1.5 ** np.arange(64)


def top_k_matches(matches: pa.Table, k: int) -> pa.Table:
    """Return each film's top `k` matches as `TOP_MATCHES_SCHEMA`. Duplicate pairs keep their maximum score and count."""
    deduplicated = matches.group_by(_MATCH_COLUMNS[:3], use_threads=False).aggregate(
        [(name, "max") for name in _MATCH_COLUMNS[3:]]
    )
    sort_keys = [
        ("id", "ascending"),
        ("score", "descending"),
        ("rating", "descending"),
        ("related_id", "ascending"),
    ]
    ranked = (
        deduplicated.rename_columns(_MATCH_COLUMNS).combine_chunks().sort_by(sort_keys)
    )
    rank = places(ranked["id"].to_numpy()) + 1
    return ranked.append_column("place", pa.array(rank, pa.int32())).filter(rank <= k)


def bucket_matches_by_film(
    matches: pa.Table, n_buckets: int
) -> Iterator[tuple[int, pa.Table]]:
    """Hash-partition matches by query film id into (bucket, matches) pairs."""
    bucket = pd.util.hash_array(matches["id"].to_numpy()) % n_buckets
    order = np.argsort(bucket, kind="stable")
    bucket, matches = bucket[order], matches.select(_MATCH_COLUMNS).take(order)
    return ((int(bucket[run.start]), matches[run]) for run in iter_key_runs(bucket))


def top_k_in_tiles(films: pa.Table, k: int) -> pa.Table:
    """Return each query film's top `k` matches within one bucket that meet its score threshold (`bar`)."""
    search = _TopKSearch(films, k)
    candidates, queries = (
        np.flatnonzero(search.entries.field(side).to_numpy(False))
        for side in ("offered", "seeks")
    )
    positions, is_query = concat_candidates_and_queries(
        search.tie_winners(candidates, k), queries
    )
    results = [search.matches(*np.empty((4, 0), np.int64))]
    for matches in search.in_groups(
        search.trait[positions], positions, is_query, np.zeros_like(positions), 1
    ):
        results.append(matches)
        if sum(map(len, results)) > 2 * len(results[0]) + 4 * _CHUNK_SIZE:
            results = [
                top_k_matches(pa.concat_tables(results), k).select(_MATCH_COLUMNS)
            ]
    return top_k_matches(pa.concat_tables(results), k)


class _TopKSearch(FilmFeatureBatch):
    """Top-k search over groups of films known to share `n_shared` features. Raises score thresholds (`bars`) as it runs.

    Members are described by parallel arrays: their `group`, the `positions` of their last (most frequent) shared
    feature, an `is_query` flag, and the `base_score` accumulated from shared features. Within a group, candidates come
    first, in tie-break order.
    """

    def __init__(self, films: pa.Table, k: int):
        super().__init__(films)
        self.k, self.number = k, pd.factorize(self.trait)[0]

    def matches(
        self,
        query_films: np.ndarray,
        candidate_films: np.ndarray,
        scores: np.ndarray,
        counts: np.ndarray,
    ) -> pa.Table:
        ratings = self.films["rating"].take(candidate_films)
        return pa.table(
            [
                self.ids[query_films],
                self.ids[candidate_films],
                ratings,
                scores,
                counts.astype(np.int32),
            ],
            _MATCH_COLUMNS,
        )

    def in_groups(
        self,
        group: np.ndarray,
        positions: np.ndarray,
        is_query: np.ndarray,
        base_score: np.ndarray,
        n_shared: int,
    ) -> Iterator[pa.Table]:
        """Score all pairs in each group or, when cheaper, split the group recursively on the next shared feature."""
        viable = np.flatnonzero(
            ~is_query
            | (
                base_score + self.tail_weight[positions]
                >= self.bars[self.film[positions]]
            )
        )
        viable = viable[np.argsort(group[viable], kind="stable")]
        rank, positions, is_query, base_score = (
            places(group[viable]),
            positions[viable],
            is_query[viable],
            (base_score + self.weight[positions])[viable],
        )
        group = np.cumsum(rank == 0) - 1
        n_queries, n_candidates = (
            np.bincount(group, side)[group] for side in (is_query, ~is_query)
        )
        cost = np.minimum(
            _SPLIT_COST.take(self.n_commoner[positions], mode="clip"),
            np.where(is_query, n_candidates, n_queries),
        )
        should_split = (
            2 * np.bincount(group, cost)[group] < n_queries * n_candidates
        ) & (n_candidates > self.k + 1)

        active = np.flatnonzero(n_queries * n_candidates)
        cumulative_size = np.cumsum(self.n_commoner[positions[active]] + 1)
        for run in iter_key_runs(
            cumulative_size[np.arange(len(active)) - rank[active]] // _CHUNK_SIZE
        ):
            members = active[run]
            # A candidate sharing no further features with a query can only make its top k by winning the group's tie-break.
            selected = members[
                is_query[members] | ~should_split[members] | (rank[members] <= self.k)
            ]
            yield from self._compare(
                group[selected],
                positions[selected],
                is_query[selected],
                base_score[selected],
                n_shared,
            )
            if len(selected := members[should_split[members]]):
                member_idx, next_positions, subgroup = self._subgroups(
                    group[selected], positions[selected]
                )
                yield from self.in_groups(
                    subgroup,
                    next_positions,
                    is_query[selected][member_idx],
                    base_score[selected][member_idx],
                    n_shared + 1,
                )

    def _subgroups(
        self, group: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the member index, position and subgroup key of each of the members' more frequent features."""
        member_idx, next_positions = self.commoner(positions)
        return (
            member_idx,
            next_positions,
            group[member_idx] * len(self.number) + self.number[next_positions],
        )

    def _compare(
        self,
        group: np.ndarray,
        positions: np.ndarray,
        is_query: np.ndarray,
        base_score: np.ndarray,
        n_shared: int,
    ) -> Iterator[pa.Table]:
        """Score each query against all candidates in its group. Groups with similar candidate counts share a matrix."""
        candidate_groups = group[~is_query]
        candidate_films = self.film[positions[~is_query]]
        candidate_idx, _, candidate_keys = self._subgroups(
            candidate_groups, positions[~is_query]
        )
        order = np.argsort(candidate_keys)
        candidate_keys = candidate_keys[order]
        columns = places(candidate_groups)[candidate_idx[order]]

        queries = np.flatnonzero(is_query)
        queries = queries[
            np.argsort(
                _find_key_ranges(candidate_groups, group[queries])[1], kind="stable"
            )
        ]
        first_candidate, n_candidates = _find_key_ranges(
            candidate_groups, group[queries]
        )
        query_idx, next_positions, query_keys = self._subgroups(
            group[queries], positions[queries]
        )
        first_hit, n_hits = _find_key_ranges(candidate_keys, query_keys)
        cumulative_size = np.cumsum(
            n_candidates + np.bincount(query_idx, n_hits, len(queries))
        )

        for rows in iter_key_runs(
            np.frexp(n_candidates)[1], cumulative_size // _CHUNK_SIZE
        ):
            query_films, width = (
                self.film[positions[queries[rows]]],
                n_candidates[rows].max(),
            )
            chunk, column_idx = slice(
                *np.searchsorted(query_idx, [rows.start, rows.stop])
            ), np.arange(width)
            feature_idx, hit_idx = spans(first_hit[chunk], n_hits[chunk])
            cell_idx = ((query_idx[chunk] - rows.start) * width)[feature_idx] + columns[
                hit_idx
            ]
            # The values are integers below 2^53, so these floating-point sums are exact.
            scores, counts = (
                np.bincount(cell_idx, weights, len(query_films) * width)
                .astype(np.int64, copy=False)
                .reshape(-1, width)
                for weights in (self.weight[next_positions[chunk]][feature_idx], None)
            )
            scores += base_score[queries[rows], None]
            candidate_matrix = candidate_films.take(
                first_candidate[rows, None] + column_idx, mode="clip"
            )
            scores[
                (column_idx >= n_candidates[rows, None])
                | (candidate_matrix == query_films[:, None])
            ] = 0
            top_columns = np.argpartition(
                column_idx - scores * width, min(self.k, width) - 1
            )[:, : self.k]
            top_scores = np.take_along_axis(scores, top_columns, 1)
            if width >= self.k > 0:
                np.maximum.at(self.bars, query_films, top_scores.min(1))
            row, rank = np.nonzero(top_scores >= self.bars[query_films, None])
            pair = row, top_columns[row, rank]
            yield self.matches(
                query_films[row],
                candidate_matrix[pair],
                scores[pair],
                counts[pair] + n_shared,
            )


def _find_key_ranges(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and occurrence count of each key in `sorted_keys`."""
    starts = np.searchsorted(sorted_keys, keys)
    return starts, np.searchsorted(sorted_keys, keys, "right") - starts

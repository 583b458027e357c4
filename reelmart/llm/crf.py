"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for batched sequence tagging.

Sequences are concatenated into one array, and the recursions advance all of them by one position per timestep. Each
sequence has an implicit `OUTSIDE` tag before its first token and after its last.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from reelmart.llm.fitting import minimize_with_adam
from reelmart.llm.word_arrays import lengths_to_offsets, find_runs

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)


class FeatureTable(NamedTuple):
    """Maps token `i` to the feature indices `features[rows[i]]`. Identical tokens share a row, which is scored once."""

    rows: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class Crf:
    """A CRF with parameters `weights[feature, tag]` and `transitions[previous_tag, tag]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, tables: Sequence[FeatureTable]) -> np.ndarray:
        scores = np.zeros((len(tables[0].rows), len(TAGS)), self.weights.dtype)
        for rows, features in tables:
            scores += sum(
                self.weights.take(column, axis=0) for column in features.T
            ).take(rows, axis=0)
        return scores

    def decode(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely tags using the Viterbi algorithm.

        If a token's emission margin for `OUTSIDE` exceeds the maximum gain from any two transitions, the best path tags
        it `OUTSIDE`. This prunes nearly all tokens and leaves short spans that are decoded independently.
        """
        transitions = self.transitions
        two_step_scores = transitions[:, :, None] + transitions[None, :, :]
        max_gain = (two_step_scores - two_step_scores[:, [OUTSIDE]]).max(axis=(0, 2))
        entity_bound = np.maximum(
            emissions[:, BEGIN] + max_gain[BEGIN],
            emissions[:, INSIDE] + max_gain[INSIDE],
        )
        candidates = np.flatnonzero(entity_bound >= emissions[:, OUTSIDE])
        sequence_ids = np.searchsorted(np.cumsum(lengths), candidates, side="right")
        steps = _positions_by_timestep(
            find_runs(candidates - np.arange(len(candidates)), sequence_ids)[1]
        )

        scores = emissions[candidates].astype(float)
        for timestep, idx in enumerate(steps):
            scores[idx] += (
                (scores[idx - 1, :, None] + transitions).max(axis=1)
                if timestep
                else transitions[OUTSIDE]
            )
        tags = np.full(len(emissions), OUTSIDE, np.int8)
        next_tags = np.full(len(candidates), OUTSIDE)
        for idx in reversed(steps):
            next_tags[: len(idx)] = tags[candidates[idx]] = (
                scores[idx] + transitions.T[next_tags[: len(idx)]]
            ).argmax(axis=1)
        return tags

    def expectations(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts using the forward-backward algorithm."""
        exp_transitions = np.exp(self.transitions)
        steps = _positions_by_timestep(lengths)
        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        prev_forward = np.zeros_like(exp_emissions)
        forward = np.zeros_like(exp_emissions)
        for timestep, idx in enumerate(steps):
            prev_forward[idx] = (
                forward[idx - 1] if timestep else np.eye(len(TAGS))[OUTSIDE]
            )
            forward[idx] = _normalize_rows(
                prev_forward[idx] @ exp_transitions * exp_emissions[idx]
            )
        backward = np.tile(exp_transitions[:, OUTSIDE], (len(exp_emissions), 1))
        for idx in reversed(steps[1:]):
            backward[idx - 1] = _normalize_rows(
                (backward[idx] * exp_emissions[idx]) @ exp_transitions.T
            )

        weighted_backward = backward * exp_emissions
        weighted_backward /= (prev_forward @ exp_transitions * weighted_backward).sum(
            axis=1, keepdims=True
        )
        marginals = prev_forward @ exp_transitions * weighted_backward
        counts = prev_forward.T @ weighted_backward * exp_transitions
        counts[:, OUTSIDE] += marginals[np.cumsum(lengths) - 1].sum(axis=0)
        return marginals, counts


def fit_crf(
    tables: Sequence[FeatureTable],
    tags: np.ndarray,
    lengths: np.ndarray,
    n_features: int,
    n_steps: int = 60,
    l2_penalty: float = 0.1,
) -> Crf:
    """Fit a CRF by maximising the L2-penalised conditional likelihood with full-batch Adam. Sequences must be non-empty."""
    previous_tags = np.roll(tags, 1)
    previous_tags[lengths_to_offsets(lengths)[:-1]] = OUTSIDE
    observed_counts = np.zeros((len(TAGS), len(TAGS)))
    np.add.at(observed_counts, (previous_tags, tags), 1)
    np.add.at(observed_counts, (tags[np.cumsum(lengths) - 1], OUTSIDE), 1)

    parameters = np.zeros((n_features + len(TAGS), len(TAGS)))
    model = Crf(parameters[:n_features], parameters[n_features:])

    def compute_gradient() -> np.ndarray:
        errors, expected_counts = model.expectations(model.emissions(tables), lengths)
        errors[np.arange(len(tags)), tags] -= 1
        gradient = l2_penalty * parameters
        gradient[n_features:] += expected_counts - observed_counts
        for rows, features in tables:
            for tag in TAGS:
                row_errors = np.bincount(rows, errors[:, tag], len(features))
                gradient[:, tag] += np.bincount(
                    features.ravel(),
                    row_errors.repeat(features.shape[1]),
                    len(gradient),
                )
        return gradient

    minimize_with_adam(parameters, compute_gradient, n_steps)
    return Crf(model.weights.astype(np.float32), model.transitions.copy())


def _positions_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Return, for each timestep, the token positions of the sequences still active, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [starts[:n] + timestep for timestep, n in enumerate(n_active)]


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)

"""Fitting small linear models to a bounded set of labelled examples."""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

_TEMPERATURES = [0.4, 0.5, 0.6, 0.8, 1.0, 1.25, 1.6, 2.0, 3.0]


def minimize_with_adam(
    parameters: np.ndarray, compute_gradient: Callable[[], np.ndarray], n_steps: int
) -> None:
    """Update `parameters` in place using full-batch Adam with a linearly decaying learning rate."""
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, n_steps + 1):
        gradient = compute_gradient()
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.8 * second_moment + 0.2 * gradient**2
        parameters -= (
            0.4
            * (1 - step / (n_steps + 1))
            * first_moment
            / (np.sqrt(second_moment) + 0.1)
        )


def fit_calibrated_logistic(
    features: Sequence[Sequence[int]],
    labels: Sequence[int],
    is_held_out: np.ndarray,
    n_features: int,
    n_steps: int = 80,
    l2_penalty: float = 0.5,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an L2-penalised multinomial logistic regression and return its `weights[feature, label]` and intercepts.

    Each example is a list of active feature indices. Holdout examples are used only to select the calibration
    temperature. The returned parameters are already divided by that temperature.
    """
    example_idx = np.repeat(
        np.arange(len(features)), [len(indices) for indices in features]
    )
    feature_idx = np.fromiter(chain.from_iterable(features), int)
    targets = np.eye(max(labels) + 1)[:, labels]
    parameters = np.zeros((len(targets), n_features + 1))
    weights = parameters[:, :-1]
    intercepts = parameters[:, -1:]

    def predict_proba(temperature: float = 1.0) -> np.ndarray:
        logits = intercepts + [
            np.bincount(example_idx, row.take(feature_idx), len(features))
            for row in weights
        ]
        exp_logits = np.exp((logits - logits.max(axis=0)) / temperature)
        return exp_logits / exp_logits.sum(axis=0)

    def compute_gradient() -> np.ndarray:
        errors = (predict_proba() - targets) * ~is_held_out
        weight_gradient = l2_penalty * weights + [
            np.bincount(feature_idx, row.take(example_idx), n_features)
            for row in errors
        ]
        return np.column_stack([weight_gradient, errors.sum(axis=1)])

    def held_out_loss(temperature: float) -> float:
        return -np.log(
            (predict_proba(temperature) * targets).sum(axis=0)[is_held_out] + 1e-12
        ).sum()

    minimize_with_adam(parameters, compute_gradient, n_steps)
    temperature = min(_TEMPERATURES, key=held_out_loss)
    return weights.T / temperature, intercepts.ravel() / temperature

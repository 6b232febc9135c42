"""Calm and turbulent volatility regimes, fitted jointly on the sessions of all symbols.

The model is a two-state hidden Markov model with Gaussian emissions, fitted by Baum-Welch. Each
observation is a session's log relative range minus the symbol's mean, so states are comparable
across symbols. Each pass computes sufficient statistics on the executors and collects only one
small table of sums.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barwright.operators.series import collect_series, sum_over_batches
from barwright.operators.sessions import compute_log_ranges
from barwright.schemas import DOUBLE, LONG, STRING, build_schema
from barwright.workspace import materialize

logger = logging.getLogger(__name__)

STATES = ("calm", "turbulent")

_MIN_VARIANCE = 1e-4
# Pseudocount added to the expected counts, so that no probability becomes zero.
_PRIOR_COUNT = 1e-3

_SESSION_STATES_SCHEMA = build_schema(
    symbol=STRING,
    open_time=LONG,
    relative_range=DOUBLE,
    state=STRING,
    p_calm=DOUBLE,
    p_turbulent=DOUBLE,
    p_turbulent_next=DOUBLE,
    calm_to_turbulent=DOUBLE,
    turbulent_to_calm=DOUBLE,
)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Initial probabilities, transition matrix (row to column) and emission parameters."""

    initial: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variance: float


class _Posterior(NamedTuple):
    """Forward-backward output for the concatenated sessions of multiple symbols."""

    values: np.ndarray
    is_first: np.ndarray
    filtered: np.ndarray
    moves: np.ndarray
    log_likelihood: float


def fit_hmm(
    sessions: DataFrame, max_passes: int = 1_000, tolerance: float = 1e-4
) -> tuple[HiddenMarkovModel, DataFrame]:
    """Fit the model, and return it with every session's state probabilities.

    `p_calm` and `p_turbulent` are smoothed over the symbol's whole history. `p_turbulent_next`
    is the one-step-ahead prediction from the filtered state at that session. Fitting stops once
    a pass improves the log likelihood per session by less than `tolerance`.

    Raises:
        ArithmeticError: If the fit has not converged after `max_passes`.
    """
    series = materialize(
        collect_series(compute_log_ranges(sessions), "open_time", "log_range")
    )
    model = HiddenMarkovModel(
        initial=np.array([0.5, 0.5]),
        transitions=np.array([[0.9, 0.1], [0.1, 0.9]]),
        means=np.array([-0.3, 0.3]),
        variance=0.15,
    )
    log_likelihood = -np.inf
    for _ in range(max_passes):
        stats = sum_over_batches(
            series,
            functools.partial(_compute_sufficient_statistics, model=model),
            (2, 7),
        )
        model = _reestimate_model(stats)
        prev_log_likelihood = log_likelihood
        log_likelihood = stats[:, 6].sum() / max(stats[:, 3].sum(), 1)
        if log_likelihood - prev_log_likelihood < tolerance:
            break
    else:
        raise ArithmeticError(f"the state model did not settle in {max_passes} passes")
    logger.info("Log likelihood per session %.5f with %s", log_likelihood, model)

    def predict_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            posterior = _forward_backward(batch, model)
            state_probs = posterior.moves.sum(axis=1).clip(0, 1)
            columns = (
                np.repeat(batch["symbol"].values, batch["open_time"].map(len)),
                np.concatenate(batch["open_time"].values),
                np.exp(np.concatenate(batch["log_range"].values)),
                np.array(STATES)[state_probs.argmax(axis=1)],
                state_probs[:, 0],
                state_probs[:, 1],
                posterior.filtered @ model.transitions[:, 1],
                model.transitions[0, 1],
                model.transitions[1, 0],
            )
            yield pd.DataFrame(dict(zip(_SESSION_STATES_SCHEMA.names, columns)))

    return model, series.mapInPandas(predict_states, _SESSION_STATES_SCHEMA)


def _forward_backward(batch: pd.DataFrame, model: HiddenMarkovModel) -> _Posterior:
    """Run the forward-backward algorithm on a batch of series.

    In the result, `moves[t, i, j]` is the posterior probability of state i at t - 1 and j at t.
    A symbol's first session uses the initial probabilities regardless of the previous state.
    This resets the chain, so all series in a batch can be processed as one sequence.
    """
    series = batch["log_range"].values
    observations = np.concatenate(
        [log_ranges - log_ranges.mean() for log_ranges in series]
    )
    is_first = np.concatenate(
        [np.arange(len(log_ranges)) == 0 for log_ranges in series]
    )
    log_density = -((observations[:, None] - model.means) ** 2) / (2 * model.variance)
    log_density -= np.log(2 * np.pi * model.variance) / 2
    max_log_density = log_density.max(axis=1, keepdims=True)
    transitions = np.where(is_first[:, None, None], model.initial, model.transitions)
    step_matrices = transitions * np.exp(log_density - max_log_density)[:, None, :]

    max_length = max(map(len, series))
    filtered = _cumulative_matrix_products(step_matrices, max_length).sum(axis=1)
    backward = _cumulative_matrix_products(
        step_matrices[::-1].transpose(0, 2, 1), max_length
    ).sum(axis=1)[::-1]
    forward_joint = np.roll(filtered, 1, axis=0)[:, :, None] * step_matrices
    pairwise_probs = forward_joint * np.roll(backward, -1, axis=0)[:, None, :]
    pairwise_probs /= pairwise_probs.sum(axis=(1, 2), keepdims=True)
    log_likelihood = (
        np.log(forward_joint.sum(axis=(1, 2))).sum() + max_log_density.sum()
    )
    return _Posterior(observations, is_first, filtered, pairwise_probs, log_likelihood)


def _cumulative_matrix_products(matrices: np.ndarray, min_length: int) -> np.ndarray:
    """Return running products over a window of at least `min_length`, normalized to sum to one."""
    products = matrices / matrices.sum(axis=(1, 2), keepdims=True)
    stride = 1
    while stride < min_length:
        products[stride:] = products[:-stride] @ products[stride:]
        products /= products.sum(axis=(1, 2), keepdims=True)
        stride *= 2
    return products


def _compute_sufficient_statistics(
    batch: pd.DataFrame, model: HiddenMarkovModel
) -> np.ndarray:
    """Compute the E-step statistics of a batch, with one row per state.

    The columns are the expected counts of starts, transitions to each state and sessions,
    followed by the weighted sums of x and x^2, and half the log likelihood.
    """
    posterior = _forward_backward(batch, model)
    state_probs = posterior.moves.sum(axis=1)
    return np.column_stack(
        [
            state_probs[posterior.is_first].sum(axis=0),
            posterior.moves[~posterior.is_first].sum(axis=0),
            state_probs.sum(axis=0),
            posterior.values @ state_probs,
            posterior.values**2 @ state_probs,
            np.full(2, posterior.log_likelihood / 2),
        ]
    )


def _reestimate_model(stats: np.ndarray) -> HiddenMarkovModel:
    """Re-estimate the model from sufficient statistics (M-step), with the calmer state first.

    The states share one variance. With separate variances, one state would capture the outliers
    in both tails and no longer represent a volatility level.
    """
    weights = stats[:, 3] + _PRIOR_COUNT
    means = stats[:, 4] / weights
    variance = (stats[:, 5] - weights * means**2).sum() / weights.sum()
    order = np.argsort(means, kind="stable")
    initial_counts = stats[order, 0] + _PRIOR_COUNT
    transition_counts = stats[:, 1:3][np.ix_(order, order)] + _PRIOR_COUNT
    return HiddenMarkovModel(
        initial=initial_counts / initial_counts.sum(),
        transitions=transition_counts / transition_counts.sum(axis=1, keepdims=True),
        means=means[order],
        variance=max(variance, _MIN_VARIANCE),
    )

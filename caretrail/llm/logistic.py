"""Logistic regression solvers for training samples of bounded size."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from caretrail.llm.arrays import group_offsets

MAX_ITERATIONS = 200
# Convergence tolerance: fitting stops when no step changes any logit by this much.
TOLERANCE = 0.01


class SparseColumn(NamedTuple):
    """The non-zero entries of one column of a matrix."""

    rows: np.ndarray
    values: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, smoothed with a pseudocount of 0.5 per class."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def to_sparse_columns(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_columns: int
) -> list[SparseColumn]:
    """Convert a matrix in coordinate (COO) format to a list of sparse columns."""
    order = np.argsort(columns, kind="stable")
    entries = np.split(
        order, group_offsets(np.bincount(columns, minlength=n_columns))[1:]
    )[:-1]
    return [SparseColumn(rows[indices], values[indices]) for indices in entries]


def fit_dense(
    features: np.ndarray, labels: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias by Newton's method, with a ridge penalty on standardised features."""
    if len(set(labels)) < 2:
        return np.zeros(features.shape[1]), prior_log_odds(labels)
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-6
    design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    coefs = np.zeros(design.shape[1])
    for _ in range(MAX_ITERATIONS):
        probs = sigmoid(design @ coefs)
        hessian = (design.T * (probs * (1 - probs))) @ design + ridge * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(hessian, design.T @ (labels - probs) - ridge * coefs)
        coefs += step / max(1, np.abs(step).max())
        if np.abs(design @ step).max() < TOLERANCE:
            break
    weights = coefs[:-1] / std
    return weights, float(coefs[-1] - weights @ mean)


def fit_non_negative(
    features: list[SparseColumn],
    labels: np.ndarray,
    lasso: float,
    penalty: list[SparseColumn],
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by coordinate descent.

    Minimises the summed log loss plus ``lasso * sum(w)`` plus ``w' penalty w / 2``.
    """
    weights = np.zeros(len(features))
    bias = prior_log_odds(labels)
    logits = np.full(len(labels), bias)

    def update_weight(index: int) -> float:
        (rows, values), (penalty_rows, penalty_values) = features[index], penalty[index]
        probs = sigmoid(logits[rows])
        gradient = (
            values @ (probs - labels[rows])
            + lasso
            + penalty_values @ weights[penalty_rows]
        )
        hessian = (
            values**2 @ (probs * (1 - probs))
            + penalty_values[penalty_rows == index].sum()
        )
        # Newton steps overshoot far from the optimum, so clip the mean logit change to 1.
        scale = values.mean()
        step = np.clip(
            -gradient / (hessian + 1e-12), -min(1 / scale, weights[index]), 1 / scale
        )
        weights[index] += step
        logits[rows] += step * values
        return abs(step) * scale

    non_empty = [index for index, column in enumerate(features) if len(column.rows)]
    for iteration in range(MAX_ITERATIONS):
        # Most weights stay at 0, so only update the active set between periodic full passes.
        full_pass = iteration % 10 == 0
        delta = max(
            map(update_weight, non_empty if full_pass else np.flatnonzero(weights)),
            default=0,
        )
        probs, prior = sigmoid(logits), sigmoid(bias)
        gradient = (probs - labels).sum() + prior - 0.5
        step = np.clip(-gradient / (probs @ (1 - probs) + prior * (1 - prior)), -1, 1)
        bias += step
        logits += step
        if full_pass and max(delta, abs(step)) < TOLERANCE:
            break
    return weights, float(bias)

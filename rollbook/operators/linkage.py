"""Supervised record linkage based on field comparisons.

Each comparison yields one of a few agreement levels, so the number of comparison patterns is bounded.
Spark aggregates the labelled pairs into counts per pattern, which are sufficient statistics for
logistic regression, so fitting and cross-validation together take a single pass over the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.literals import array_literal
from rollbook.session import materialize

_REGULARIZATION_STRENGTH = 1.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ScoredPairs:
    """Pairs with a ``score`` column, and the ROC AUC on held-out labelled pairs (``None`` if undefined)."""

    pairs: DataFrame
    held_out_auc: float | None


def score_pairs(
    pairs_df: DataFrame,
    comparisons: Sequence[Sequence[str]],
    label_col: str,
    pair_hash: Column,
    keep: Sequence[str],
    num_folds: int = 5,
) -> ScoredPairs:
    """Compute an out-of-fold match probability for each pair, assigning folds by ``pair_hash``.

    A comparison is a list of SQL conditions; a pair's level is the first that holds, or 0 if none do.
    ``label_col`` is boolean, and null for unlabelled pairs. A model trained on a single class scores 0.5.
    """
    level_counts = [len(conditions) + 1 for conditions in comparisons]
    cell_index = F.pmod(pair_hash, num_folds).cast("int")
    for conditions, num_levels in zip(comparisons, level_counts):
        cases = " ".join(
            f"WHEN {condition} THEN {level}"
            for level, condition in enumerate(conditions, 1)
        )
        cell_index = cell_index * num_levels + F.expr(f"CASE {cases} ELSE 0 END")
    encoded_df = materialize(
        pairs_df.select(*keep, label_col, cell_index.alias("_cell"))
    )

    counts = np.zeros((num_folds * math.prod(level_counts), 2))
    for index, is_match, count in (
        encoded_df.dropna(subset=[label_col])
        .groupBy("_cell", label_col)
        .count()
        .collect()
    ):
        counts[index, int(is_match)] = count
    fold_counts = counts.reshape(num_folds, -1, 2)
    design_matrix = _one_hot(level_counts)
    scores = np.concatenate(
        [
            _fit_match_probabilities(design_matrix, fold_counts.sum(axis=0) - held_out)
            for held_out in fold_counts
        ]
    )

    score = F.get(array_literal(scores.tolist(), "double"), "_cell")
    return ScoredPairs(
        encoded_df.select(*keep, label_col, score.alias("score")),
        _area_under_curve(scores, counts),
    )


def _one_hot(level_counts: Sequence[int]) -> np.ndarray:
    """Build the design matrix: one row per pattern, with an intercept and one-hot encoded comparison levels."""
    levels = np.indices(level_counts).reshape(len(level_counts), -1)
    return np.hstack(
        [
            np.ones((levels.shape[1], 1)),
            *(np.eye(size)[level] for size, level in zip(level_counts, levels)),
        ]
    )


def _fit_match_probabilities(
    design_matrix: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression on (non-match, match) counts and return each pattern's match probability."""
    probability = np.full(len(design_matrix), 0.5)
    if not counts.sum(axis=0).all():
        return probability
    matches = counts[:, 1]
    totals = counts.sum(axis=1)
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        gradient = (
            design_matrix.T @ (matches - totals * probability)
            - _REGULARIZATION_STRENGTH * weights
        )
        hessian = (
            design_matrix.T * (totals * probability * (1 - probability))
        ) @ design_matrix + _REGULARIZATION_STRENGTH * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
        probability = 1 / (1 + np.exp(-design_matrix @ weights))
    return probability


def _area_under_curve(scores: np.ndarray, counts: np.ndarray) -> float | None:
    _, rank = np.unique(scores, return_inverse=True)
    negatives, positives = (np.bincount(rank, weights=column) for column in counts.T)
    num_pairs = negatives.sum() * positives.sum()
    return (
        float(positives @ (negatives.cumsum() - negatives / 2) / num_pairs)
        if num_pairs
        else None
    )

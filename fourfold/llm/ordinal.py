"""Cumulative-link regression on hashed features: one weight for each feature, ordered thresholds between grades.

The chance that a text reaches more than grade k is the logistic function of its score less threshold k.
With two grades this is logistic regression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

#: Bits of a hashed feature's number.
BITS = 18
#: Chi-squared from which on a feature is taken to depend on the grade.
LEAST_APART = 20.0


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """For each threshold, the chance of a grade above it."""
        return sigmoid(self.weights[features].sum(dtype=np.float64) - self.thresholds)


def fit(features: Sequence[np.ndarray], grades: np.ndarray, least_apart: float = LEAST_APART, rounds: int = 300, penalty: float = 1e-4) -> OrdinalModel:
    """A model from each row's distinct feature numbers and its grade from 0 on.

    Every feature whose rows are at least ``least_apart`` (chi-squared) from the shares of the grades gets a weight, however many
    these are; the others tell no grade from another that chance would not. Without rows of at least two grades there is nothing to learn: the model then expects the grade that it has seen, or the highest if none.
    """
    top = int(grades.max()) if len(grades) else 1
    if len(np.unique(grades)) < 2:
        return OrdinalModel(np.zeros(1 << BITS, np.float32), np.where(np.arange(max(top, 1)) < top, -5.0, 5.0 if len(grades) else -5.0))
    sizes = np.array([len(f) for f in features])
    column = np.concatenate(features).astype(np.int64)
    row = np.repeat(np.arange(len(features)), sizes)
    # How far each feature's rows are from the grades' shares (chi-squared).
    every = np.bincount(grades, minlength=top + 1) / len(grades)
    found = np.stack([np.bincount(column[grades[row] == g], minlength=1 << BITS) for g in range(top + 1)])
    usual = every[:, None] * found.sum(axis=0)
    apart = ((found - usual) ** 2 / np.maximum(usual, 1e-9)).sum(axis=0)
    used = np.flatnonzero(apart >= least_apart)
    place = np.full(1 << BITS, -1)
    place[used] = np.arange(len(used))
    known = place[column] >= 0
    column, row = place[column[known]], row[known]
    # Rare features move more, as in adaptive gradient steps; thresholds start at the grades' shares.
    weights, seen = np.zeros(len(used)), np.full(len(used), 1e-8)
    share = np.array([(grades <= k).mean() for k in range(top)]).clip(1e-3, 1 - 1e-3)
    limits, seen_limits = np.log(share / (1 - share)), np.full(top, 1e-8)
    for _ in range(rounds):
        score = np.bincount(row, weights[column], minlength=len(features))
        edges = np.concatenate([[-np.inf], limits, [np.inf]])
        with np.errstate(over="ignore"):
            below, upto = sigmoid(edges[grades] - score), sigmoid(edges[grades + 1] - score)
        chance = np.maximum(upto - below, 1e-9)
        slope = (1 - below - upto) / len(features)
        step = np.bincount(column, slope[row], minlength=len(used)) + penalty * weights
        seen += step ** 2
        weights -= 0.2 * step / np.sqrt(seen)
        pull = np.array([(below * (1 - below) / chance)[grades == k + 1].sum() - (upto * (1 - upto) / chance)[grades == k].sum()
                         for k in range(top)]) / len(features)
        seen_limits += pull ** 2
        limits = np.sort(limits - 0.1 * pull / np.sqrt(seen_limits))
    out = np.zeros(1 << BITS, np.float32)
    out[used] = weights
    return OrdinalModel(out, limits)

"""Gradient-boosted trees on feature histograms, small enough to train on one sample.

Trees are complete binary trees kept in flat arrays: the children of node ``k`` are
``2k + 1`` and ``2k + 2``. All rows step through all trees at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """``feature`` and ``threshold`` per tree and inner node, ``value`` per tree and leaf."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        trees, inner = self.feature.shape
        total = np.full(len(x), self.start)
        if trees and len(x):
            all_trees, rows = np.arange(trees)[None, :], np.arange(len(x))[:, None]
            node = np.zeros((len(x), trees), np.int64)
            while node[0, 0] < inner:
                right = x[rows, self.feature[all_trees, node]] > self.threshold[all_trees, node]
                node = 2 * node + 1 + right
            total += self.value[all_trees, node - inner].sum(1)
        return 1 / (1 + np.exp(-total))


def train(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
    least_weight: float = 2.0, ridge: float = 1.0,
) -> Trees:
    """Fit 0/1 labels by logistic loss.

    Features are cut into ``bins`` at their quantiles once. A level of a tree sums gradients
    per node, feature and bin and splits each node where the loss falls most. Without rows,
    every score is one half.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    inner, features = 2**depth - 1, x.shape[1]
    if not len(x):
        return Trees(start, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], x[:, f], "left") for f in range(features)], 1)
    cell = binned + np.arange(features) * bins
    score = np.full(len(x), start)
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = p - y, p * (1 - p)
        node = np.zeros(len(x), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (features * bins) + cell).ravel()
            sums = [
                np.bincount(at, np.repeat(v, features), width * features * bins)
                .reshape(width, features, bins).cumsum(2)
                for v in (gradient, weight)
            ]
            (g, h), (all_g, all_h) = sums, (s[:, :1, -1:] for s in sums)
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            gain[(h < least_weight) | (all_h - h < least_weight)] = 0
            gain = gain[:, :, :-1].reshape(width, -1)
            best = gain.argmax(1)
            f, b = best // (bins - 1), best % (bins - 1)
            split = gain[np.arange(width), best] > 1e-9
            feature[t, first : first + width] = f
            threshold[t, first : first + width] = np.where(split, cuts[b, f], np.inf)
            own = node - first
            node = 2 * node + 1 + (x[np.arange(len(x)), f[own]] > threshold[t, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (gradient, weight))
        value[t] = -rate * g / (h + ridge)
        score += value[t, leaf]
    return Trees(start, feature, threshold, value)

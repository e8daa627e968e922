"""Gradient-boosted trees for yes-or-no labels, small enough to train on the driver."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 4
BINS = 16


@dataclass(frozen=True)
class Trees:
    """Complete binary trees: ``feature`` and ``threshold`` by inner node, ``leaf`` values."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, row = np.zeros(len(x)), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), int)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[row, feature[node]] > threshold[node])
            total += leaf[node - (2**DEPTH - 1)]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, rate: float = 0.3) -> Trees:
    inner, width = 2**DEPTH - 1, x.shape[1]
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    edges = np.c_[edges, (x.min(0) + x.max(0)) / 2]  # rare 0/1 features need a cut as well
    edges.sort(axis=1)
    bins = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T, strict=True)], 1)
    size = BINS + 1
    features = np.zeros((trees, inner), int)
    thresholds, leaves, total = np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), np.zeros(len(y))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), int)
        for level in range(DEPTH):
            first, nodes = 2**level - 1, 2**level
            key = ((node - first)[:, None] * width + np.arange(width)) * size + bins
            sums = [
                np.bincount(key.ravel(), np.repeat(v, width), nodes * width * size).reshape(nodes, width, size).cumsum(2)
                for v in (gradient, weight)
            ]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            gain = (g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1))[:, :, :-1].reshape(nodes, -1)
            best = gain.argmax(1)
            features[t, first : first + nodes] = best // (size - 1)
            thresholds[t, first : first + nodes] = edges[best // (size - 1), best % (size - 1)]
            node = 2 * node + 1 + (x[np.arange(len(y)), features[t][node]] > thresholds[t][node])
        leaf = node - inner
        leaves[t] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        total += leaves[t][leaf]
    return Trees(features, thresholds, leaves)

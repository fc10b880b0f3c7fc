"""Gradient-boosted trees for a yes-or-no label, small enough to fit in one process."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH, ROUNDS, RATE, BINS = 5, 60, 0.3, 48
LEAST_WEIGHT, RIDGE = 4.0, 1.0


@dataclass
class Trees:
    """Complete binary trees of one depth; node k has the children 2k + 1 and 2k + 2."""

    feature: np.ndarray  # (trees, inner nodes)
    limit: np.ndarray
    leaf: np.ndarray  # (trees, leaves)
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            out += leaf[node - len(feature)]
        return out


def boost(x: np.ndarray, label: np.ndarray) -> Trees:
    """Fit ``ROUNDS`` trees in turn to the gradient of the logistic loss, on features cut into quantile bins."""
    n, width = x.shape
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(width)]
    binned = np.column_stack([np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)])
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    feature, limit, leaf = np.zeros((ROUNDS, inner), np.int64), np.full((ROUNDS, inner), np.inf), np.zeros((ROUNDS, leaves))
    share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    odds = np.full(n, start)
    for t in range(ROUNDS):
        p = 1 / (1 + np.exp(-odds))
        gradient, weight = label - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for depth in range(DEPTH):
            first, count = 2**depth - 1, 2**depth
            gain = np.zeros((count, width, BINS))
            for f in range(width):
                at = (node - first) * BINS + binned[:, f]
                g = np.bincount(at, gradient, count * BINS).reshape(count, BINS).cumsum(1)
                h = np.bincount(at, weight, count * BINS).reshape(count, BINS).cumsum(1)
                right_g, right_h = g[:, -1:] - g, h[:, -1:] - h
                better = g**2 / (h + RIDGE) + right_g**2 / (right_h + RIDGE) - g[:, -1:] ** 2 / (h[:, -1:] + RIDGE)
                gain[:, f] = np.where((h >= LEAST_WEIGHT) & (right_h >= LEAST_WEIGHT), better, 0)
            best = gain.reshape(count, -1).argmax(1)
            split = gain.reshape(count, -1).max(1) > 1e-9
            f, b = best // BINS, best % BINS
            for k in np.flatnonzero(split):
                feature[t, first + k], limit[t, first + k] = f[k], cuts[f[k]][b[k]]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > limit[t, node])
        at = node - inner
        leaf[t] = RATE * np.bincount(at, gradient, leaves) / (np.bincount(at, weight, leaves) + RIDGE)
        odds += leaf[t, at]
    return Trees(feature, limit, leaf, start)

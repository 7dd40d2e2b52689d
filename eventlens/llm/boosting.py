"""Gradient-boosted regression trees for a yes/no target, in numpy.

Trees grow level by level on binned features. A feature may be declared
monotone: +1 forbids splits after which the score falls as the feature rises,
-1 the opposite, and each child's leaf values stay on its side of the split's
midpoint. A fitted forest is five flat node arrays, so scoring a batch takes
one vectorised step per tree level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """Flat nodes of all trees. A leaf points to itself; ``roots`` has each tree's first node."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The log odds of each row of ``x``."""
        rows = np.arange(len(x))[:, None]
        node = np.broadcast_to(self.roots, (len(x), len(self.roots))).copy()
        for _ in range(self.depth):
            low = x[rows, self.feature[node]] <= self.threshold[node]
            node = np.where(low, self.left[node], self.right[node])
        return self.base + self.value[node].sum(axis=1)


def fit(x: np.ndarray, y: np.ndarray, monotone: list[int], trees: int = 60, depth: int = 4,
        rate: float = 0.2, bins: int = 64, ridge: float = 1.0, least_rows: int = 10) -> Forest:
    """Fits a forest to rows ``x`` and targets ``y`` in {0, 1} by logistic loss."""
    n, width = x.shape
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1], method="lower"))
            for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], x[:, f], side="left") for f in range(width)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total = np.full(n, base)
    feature, threshold, left, right, value, roots = [], [], [], [], [], []

    def leaf(v: float) -> int:
        feature.append(0)
        threshold.append(0.0)
        left.append(len(left))
        right.append(len(right))
        value.append(v)
        return len(value) - 1

    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        pull, weight = y - p, p * (1 - p)

        def best_value(rows: np.ndarray, low: float, high: float) -> float:
            return float(np.clip(pull[rows].sum() / (weight[rows].sum() + ridge), low, high))

        root = leaf(best_value(np.arange(n), -np.inf, np.inf))
        roots.append(root)
        level = [(root, np.arange(n), -np.inf, np.inf)]
        for _ in range(depth):
            below = []
            for node, rows, low, high in level:
                split = _best_split(binned[rows], pull[rows], weight[rows], monotone, bins, ridge,
                                    least_rows, low, high)
                if split is None:
                    continue
                f, cut = split
                goes_left = binned[rows, f] <= cut
                a, b = rows[goes_left], rows[~goes_left]
                va, vb = best_value(a, low, high), best_value(b, low, high)
                middle = (va + vb) / 2
                bounds_a, bounds_b = (low, high), (low, high)
                if monotone[f] > 0:
                    bounds_a, bounds_b = (low, middle), (middle, high)
                elif monotone[f] < 0:
                    bounds_a, bounds_b = (middle, high), (low, middle)
                feature[node], threshold[node] = f, float(cuts[f][cut])
                left[node], right[node] = leaf(va), leaf(vb)
                below += [(left[node], a, *bounds_a), (right[node], b, *bounds_b)]
            level = below
        tree = Forest(*map(np.asarray, (feature, threshold, left, right, value)), np.array([root]), depth, 0.0)
        total += rate * tree.score(x)
    return Forest(np.array(feature), np.array(threshold), np.array(left), np.array(right),
                  rate * np.array(value), np.array(roots), depth, base)


def _best_split(binned, pull, weight, monotone, bins, ridge, least_rows, low, high):
    """The (feature, bin) whose split gains most, or None."""
    best, found = 1e-6, None
    whole = pull.sum() ** 2 / (weight.sum() + ridge)
    for f in range(binned.shape[1]):
        g = np.cumsum(np.bincount(binned[:, f], pull, bins))[:-1]
        h = np.cumsum(np.bincount(binned[:, f], weight, bins))[:-1]
        n = np.cumsum(np.bincount(binned[:, f], minlength=bins))[:-1]
        gr, hr = pull.sum() - g, weight.sum() - h
        gain = g ** 2 / (h + ridge) + gr ** 2 / (hr + ridge) - whole
        va, vb = np.clip(g / (h + ridge), low, high), np.clip(gr / (hr + ridge), low, high)
        allowed = (n >= least_rows) & (len(binned) - n >= least_rows) & ((vb - va) * monotone[f] >= 0)
        gain = np.where(allowed, gain, 0)
        if gain.max() > best:
            best, found = gain.max(), (f, int(gain.argmax()))
    return found

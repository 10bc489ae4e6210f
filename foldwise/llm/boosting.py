"""Gradient-boosted trees for two classes, held in flat numpy arrays.

Training takes a bounded sample that fits on one machine.  Scoring is a handful of
array look-ups per tree level, so it runs inside Spark tasks on whole batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees: node i has the children 2i + 1 and 2i + 2.

    A row goes right where its feature exceeds the threshold.  ``leaf`` holds the
    values of the last level.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of class 1 of each row."""
        total = np.full(len(rows), self.base)
        inner, every = self.feature.shape[1], np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    directions: list[int],
    trees: int = 40,
    depth: int = 3,
    rate: float = 0.3,
    bins: int = 64,
    least: float = 5.0,
    weight: float = 1.0,
) -> Trees:
    """Boost logistic loss on ``rows`` (one column per feature) and ``labels`` of 0 and 1.

    ``directions`` has +1 for a feature that may only raise the score, -1 for one that
    may only lower it, and 0 for a free one.  A split that breaks its direction is not
    taken, and the values on its two sides stay on their side of the middle between
    them, so the whole sum is monotone.  ``least`` is the least number of rows on a
    side and ``weight`` the penalty on leaf values.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T, strict=True)])
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(rows), base)
    inner = 2**depth - 1
    features, thresholds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        gradient, curve = labels - chance, chance * (1 - chance)
        places = [(np.arange(len(rows)), -np.inf, np.inf)]
        for node in range(inner):
            at, low, high = places[node]
            best = (1e-9, None)
            for f, direction in enumerate(directions):
                if len(at) < 2 * least or not len(edges[f]):
                    continue
                n = len(edges[f]) + 1
                g, h, c = (np.bincount(binned[at, f], w, n).cumsum() for w in (gradient[at], curve[at], None))
                left, right = g[:-1] / (h[:-1] + weight), (g[-1] - g[:-1]) / (h[-1] - h[:-1] + weight)
                left, right = np.clip(left, low, high), np.clip(right, low, high)
                gain = (
                    g[:-1] * left - (h[:-1] + weight) * left**2 / 2
                    + (g[-1] - g[:-1]) * right - (h[-1] - h[:-1] + weight) * right**2 / 2
                )
                whole = np.clip(g[-1] / (h[-1] + weight), low, high)
                gain -= g[-1] * whole - (h[-1] + weight) * whole**2 / 2
                allowed = (c[:-1] >= least) & (c[-1] - c[:-1] >= least) & (direction * (right - left) >= 0)
                gain = np.where(allowed, gain, -np.inf)
                k = int(gain.argmax())
                if gain[k] > best[0]:
                    best = (gain[k], (f, k, left[k], right[k]))
            if best[1] is None:
                places += [(at, low, high), (at[:0], low, high)]
                continue
            f, k, left, right = best[1]
            features[t, node], thresholds[t, node] = f, edges[f][k]
            middle, goes_right = (left + right) / 2, binned[at, f] > k
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
            one, other = bounds.get(directions[f], ((low, high), (low, high)))
            places += [(at[~goes_right], *one), (at[goes_right], *other)]
        for i, (at, low, high) in enumerate(places[inner:]):
            value = gradient[at].sum() / (curve[at].sum() + weight) if len(at) else 0.0
            leaves[t, i] = rate * np.clip(value, low, high)
            score[at] += leaves[t, i]
    return Trees(features, thresholds, leaves, base)

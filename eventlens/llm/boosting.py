"""Gradient-boosted trees for a yes-or-no label, small enough to train anywhere."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete trees of one depth; ``features`` and ``limits`` hold their inner
    nodes level by level, ``values`` their leaves."""

    start: float
    features: np.ndarray  # trees x inner nodes
    limits: np.ndarray
    values: np.ndarray  # trees x leaves

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.features.shape[1]
        for feature, limit, value in zip(self.features, self.limits, self.values):
            at = np.zeros(len(x), dtype=np.int64)
            while len(x) and at[0] < inner:
                at = 2 * at + 1 + (x[rows, feature[at]] > limit[at])
            total += value[at - inner]
        return total


def boost(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.25, least: float = 5.0) -> BoostedTrees:
    """Fit to the log loss by second-order steps. Splits are searched over at most
    ``BINS`` quantiles of each feature; a leaf holds a curvature of ``least`` / 4."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    z = np.full(len(y), start)
    inner = 2**depth - 1
    features, limits, values = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-z))
        slope, curve = y - p, p * (1 - p)
        feature, limit, value = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(inner + 1)
        members = {0: np.arange(len(y))}
        for node in range(inner):
            rows = members.pop(node)
            best = (1e-6, 0, np.inf, None)
            s, c = slope[rows].sum(), curve[rows].sum()
            for f in range(x.shape[1]) if len(rows) else ():
                if not len(edges[f]):
                    continue
                ls = np.cumsum(np.bincount(binned[rows, f], slope[rows], len(edges[f]) + 1))[:-1]
                lc = np.cumsum(np.bincount(binned[rows, f], curve[rows], len(edges[f]) + 1))[:-1]
                gain = ls**2 / (lc + 1) + (s - ls) ** 2 / (c - lc + 1) - s**2 / (c + 1)
                gain[(lc < least / 4) | (c - lc < least / 4)] = 0
                k = int(gain.argmax())
                if gain[k] > best[0]:
                    best = (gain[k], f, edges[f][k], binned[rows, f] > k)
            _, feature[node], limit[node], right = best
            right = np.zeros(len(rows), dtype=bool) if right is None else right
            members[2 * node + 1], members[2 * node + 2] = rows[~right], rows[right]
        for leaf, rows in members.items():
            value[leaf - inner] = rate * slope[rows].sum() / (curve[rows].sum() + 1)
            z[rows] += value[leaf - inner]
        features.append(feature), limits.append(limit), values.append(value)
    return BoostedTrees(start, np.array(features), np.array(limits), np.array(values))

"""Gradient-boosted trees for a yes-or-no label, small enough to fit on one sample of rows."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of a fixed depth: each level of a tree asks one question of every row that reaches a node."""

    depth: int = 4
    bias: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)  # feature, border, value by node

    def _leaf(self, x: np.ndarray, feature: np.ndarray, border: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[rows, feature[node]] > border[node])
        return node

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.bias)
        for feature, border, value in self.trees:
            out += value[self._leaf(x, feature, border)]
        return out


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 40, rate: float = 0.3, bins: int = 16) -> BoostedTrees:
    """Fit log odds by second-order boosting; splits are searched between quantiles of each feature."""
    model = BoostedTrees(bias=float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3))))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T, strict=True)])
    width, features = bins + 1, x.shape[1]
    cell = binned + np.arange(features) * width
    score = np.full(len(y), model.bias)
    inner = 2**model.depth - 1
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        feature, border, value = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(2 * inner + 1)
        node = np.zeros(len(y), np.int64)
        for k in range(2 * inner + 1):
            rows = np.flatnonzero(node == k)
            if not len(rows):
                continue
            value[k] = rate * slope[rows].sum() / (bend[rows].sum() + 1)
            if k >= inner:
                continue
            sums = [np.bincount(cell[rows].ravel(), np.repeat(v[rows], features), features * width).reshape(features, width).cumsum(axis=1) for v in (slope, bend)]
            (g, h), (g_all, h_all) = sums, (slope[rows].sum(), bend[rows].sum())
            gain = g**2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1)
            f, b = np.unravel_index(np.argmax(gain), gain.shape)
            if b < len(edges[f]):
                feature[k], border[k] = f, edges[f][b]
            node[rows] = 2 * k + 1 + (x[rows, feature[k]] > border[k])
        model.trees.append((feature, border, value))
        score += value[node]
    return model

"""Generalised additive models with pairwise interactions, boosted from shallow trees.

Every feature has a lookup table over its quantile bins. Training visits the features in
turn, again and again: a tree of at most four leaves is fitted to the current gradient and a
small step of it is added to the table. Then the pairs of features that explain most of what
is left get two-dimensional tables in the same way. A score is a sum of table entries.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

#: Weight of the penalty on leaf values, in units of the second derivative.
SHRINKAGE = 1.0


def gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + SHRINKAGE)


def best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain of the best split of consecutive bins, and the first bin of its right side."""
    if len(g) < 2:
        return 0.0, 0
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = gain(left_g, left_h) + gain(g.sum() - left_g, h.sum() - left_h) - gain(g.sum(), h.sum())
    cut = int(np.argmax(gains))
    return float(gains[cut]), cut + 1


def tree_table(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Leaf values by bin of a tree of depth two over one feature."""
    table = np.zeros(len(g))
    _, middle = best_cut(g, h)
    for a, b in ((0, middle), (middle, len(g))):
        _, cut = best_cut(g[a:b], h[a:b])
        for i, j in ((a, a + cut), (a + cut, b)):
            if j > i:
                table[i:j] = g[i:j].sum() / (h[i:j].sum() + SHRINKAGE)
    return table


def pair_table(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values by bins of the best four quadrants of two features."""
    sums = [np.cumsum(np.cumsum(x, 0), 1) for x in (g, h)]
    quadrants = [(x, x[:, -1:] - x, x[-1:] - x, x[-1, -1] - x[:, -1:] - x[-1:] + x) for x in sums]
    gains = sum(gain(a, b) for a, b in zip(*quadrants)) - gain(sums[0][-1, -1], sums[1][-1, -1])
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    leaves = [a[i, j] / (b[i, j] + SHRINKAGE) for a, b in zip(*quadrants)]
    table = np.empty(g.shape)
    table[:i + 1, :j + 1], table[:i + 1, j + 1:], table[i + 1:, :j + 1], table[i + 1:, j + 1:] = leaves
    return float(gains[i, j]), table


@dataclass
class AdditiveModel:
    """`tables` by tuples of one or two features, over the bins that `edges` part."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of `features`."""
        bins = binned(features, self.edges)
        total = self.intercept + sum(table[tuple(bins[i] for i in key)] for key, table in self.tables.items())
        return 1 / (1 + np.exp(-np.broadcast_to(total, len(features))))


def binned(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(edges)]


def fit_additive(features: np.ndarray, labels: np.ndarray, n_bins: int = 48, rounds: int = 150, pairs: int = 6,
                 rate: float = 0.15, weights: np.ndarray | None = None) -> AdditiveModel:
    """A model of `labels` (0 or 1). Without rows it gives 0.5; with one class, nearly that class.

    `weights` says how much each row counts, in proportion to the others.
    """
    y = labels.astype(float)
    weights = np.ones(len(y)) if weights is None else weights / weights.mean() if len(y) else weights
    prior = ((weights * y).sum() + 0.5) / (len(y) + 1)
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, n_bins + 1)[1:-1])) if len(y) else np.zeros(0)
             for x in features.T]
    model = AdditiveModel(float(np.log(prior / (1 - prior))), edges, {})
    if len(y) == 0 or y.min() == y.max():
        return model
    bins, total = binned(features, edges), np.full(len(y), model.intercept)
    sizes = [len(e) + 1 for e in edges]

    def histograms(key):
        shape = tuple(sizes[i] for i in key)
        cell = np.ravel_multi_index([bins[i] for i in key], shape)
        p = 1 / (1 + np.exp(-total))
        return [np.bincount(cell, w, int(np.prod(shape))).reshape(shape) for w in (weights * (y - p), weights * p * (1 - p))]

    def boost(keys):
        for key in keys * rounds:
            g, h = histograms(key)
            table = rate * (tree_table(g, h) if len(key) == 1 else pair_table(g, h)[1])
            model.tables[key] = model.tables.get(key, 0) + table
            total[:] += table[tuple(bins[i] for i in key)]

    boost([(i,) for i in range(len(edges))])
    ranked = sorted(combinations(range(len(edges)), 2), key=lambda key: -pair_table(*histograms(key))[0])
    boost(ranked[:pairs])
    return model

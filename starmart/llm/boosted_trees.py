"""Gradient-boosted trees for yes/no labels, kept as flat node arrays.

Trained with numpy on a bounded sample. A chosen feature can be constrained to
only raise (+1) or only lower (-1) the score. The arrays score many rows at
once, or become one SQL expression for scoring without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SMOOTHING = 1.0


@dataclass
class BoostedTrees:
    """Node arrays of all trees; a leaf points to itself on both sides."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of "yes" for each row."""
        total = np.full(len(features), self.base)
        rows = np.arange(len(features))
        for root in self.roots:
            node = np.full(len(features), root)
            for _ in range(self.depth):
                below = features[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(below, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))

    def score_column(self, features: list[Column]) -> Column:
        """The same probability as an expression over the feature columns."""

        def branch(node: int) -> Column:
            if self.left[node] == node:
                return F.lit(float(self.value[node]))
            return (F.when(features[self.feature[node]] <= F.lit(float(self.threshold[node])),
                           branch(self.left[node])).otherwise(branch(self.right[node])))

        total = F.lit(float(self.base))
        for root in self.roots:
            total = total + branch(root)
        return 1 / (1 + F.exp(-total))


def train(features: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.2,
          min_rows: int = 8, monotone: dict[int, int] | None = None, bins: int = 64) -> BoostedTrees:
    """Fit to ``labels`` (0 or 1). Without both labels the score is constant."""
    features, labels = np.asarray(features, float), np.asarray(labels, float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    nodes: list[list] = []  # feature, threshold, left, right, value
    roots = []
    base = float(np.log(share / (1 - share)))
    if 0 < labels.sum() < len(labels):
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in features.T]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, features.T)], axis=1)
        total = np.full(len(labels), base)
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-total))
            step = np.zeros(len(labels))
            roots.append(_grow(nodes, binned, cuts, chance - labels, chance * (1 - chance),
                               np.arange(len(labels)), depth, rate, min_rows, monotone or {},
                               (-np.inf, np.inf), step))
            total += step
    columns = list(zip(*nodes)) if nodes else [[]] * 5
    kinds = (np.int64, float, np.int64, np.int64, float)
    return BoostedTrees(*(np.array(c, k) for c, k in zip(columns, kinds)), np.array(roots, np.int64), depth, base)


def _grow(nodes, binned, cuts, slope, curve, rows, depth, rate, min_rows, monotone, bounds, step) -> int:
    """Add the subtree for ``rows``; writes their values to ``step`` and returns its first node."""
    low, high = bounds

    def best_value(g, h):
        return np.clip(-g / (h + SMOOTHING), low, high)

    def gain(g, h):
        value = best_value(g, h)
        return -(g * value + (h + SMOOTHING) * value * value / 2)

    g, h = slope[rows], curve[rows]
    number = len(nodes)
    value = float(best_value(g.sum(), h.sum()))
    nodes.append([0, 0.0, number, number, rate * value])
    best = (1e-6, None, None, None)
    if depth and len(rows) >= 2 * min_rows:
        for f, cut in enumerate(cuts):
            if not len(cut):
                continue
            bin_of = binned[rows, f]
            size = len(cut) + 1
            gl = np.cumsum(np.bincount(bin_of, g, size))[:-1]
            hl = np.cumsum(np.bincount(bin_of, h, size))[:-1]
            nl = np.cumsum(np.bincount(bin_of, minlength=size))[:-1]
            gains = gain(gl, hl) + gain(g.sum() - gl, h.sum() - hl) - gain(g.sum(), h.sum())
            allowed = (nl >= min_rows) & (len(rows) - nl >= min_rows)
            if f in monotone:
                rise = best_value(g.sum() - gl, h.sum() - hl) - best_value(gl, hl)
                allowed &= rise * monotone[f] >= 0
            gains = np.where(allowed, gains, 0)
            at = int(gains.argmax())
            if gains[at] > best[0]:
                values = best_value(gl[at], hl[at]), best_value(g.sum() - gl[at], h.sum() - hl[at])
                best = (gains[at], f, at, float(sum(values) / 2))
    if best[1] is None:
        step[rows] = rate * value
        return number
    _, f, at, middle = best
    below = binned[rows, f] <= at
    # A constrained split keeps all values below it on their side of the middle.
    sides = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(
        monotone.get(f), (bounds, bounds))
    nodes[number][:2] = [f, float(cuts[f][at])]
    for side, chosen, limits in ((2, below, sides[0]), (3, ~below, sides[1])):
        nodes[number][side] = _grow(nodes, binned, cuts, slope, curve, rows[chosen], depth - 1, rate,
                                    min_rows, monotone, limits, step)
    return number

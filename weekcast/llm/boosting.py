"""Gradient-boosted decision trees for two classes, over binned features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A complete tree of fixed depth: feature and bound of each inner node, value of each leaf."""

    feature: np.ndarray
    bound: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Leaf values of rows."""
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        while node.size and node[0] < len(self.feature):
            node = 2 * node + 1 + (x[rows, self.feature[node]] > self.bound[node])
        return self.value[node - len(self.feature)]


@dataclass(frozen=True)
class Forest:
    """Trees whose values add up to the log-odds of class 1."""

    start: float
    trees: tuple[Tree, ...]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of rows."""
        return self.start + sum((tree.predict(x) for tree in self.trees), np.zeros(len(x)))


def _grow(x: np.ndarray, codes: np.ndarray, edges: list[np.ndarray], slope: np.ndarray, curve: np.ndarray, depth: int, pull: float) -> Tree:
    inner, bins = 2**depth - 1, max(len(e) for e in edges) + 1
    feature, bound = np.zeros(inner, np.int64), np.full(inner, np.inf)
    node = np.zeros(len(x), np.int64)
    for level in range(depth):
        first, width = 2**level - 1, 2**level
        best, at = np.full(width, 1e-6), np.full((width, 2), -1)
        for k, cuts in enumerate(edges):
            cell = (node - first) * bins + codes[:, k]
            g, h = (np.bincount(cell, w, width * bins).reshape(width, bins).cumsum(1) for w in (slope, curve))
            all_g, all_h = g[:, -1:], h[:, -1:]
            gain = g**2 / (h + pull) + (all_g - g) ** 2 / (all_h - h + pull) - all_g**2 / (all_h + pull)
            gain = gain[:, : len(cuts)]
            if gain.size:
                top = gain.argmax(1)
                better = gain[np.arange(width), top] > best
                best[better], at[better] = gain[np.arange(width), top][better], np.stack([np.full(width, k), top], 1)[better]
        for i, (k, cut) in enumerate(at):
            if k >= 0:
                feature[first + i], bound[first + i] = k, edges[k][cut]
        node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > bound[node])
    g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, curve))
    return Tree(feature, bound, g / (h + pull))


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, pull: float = 1.0, bins: int = 32) -> Forest:
    """Minimise the logistic loss; ``pull`` shrinks the leaves' values."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in x.T]
    codes = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T, strict=True)], 1)
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3))
    start = float(np.log(share / (1 - share)))
    total, grown = np.full(len(x), start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        tree = _grow(x, codes, edges, y - p, p * (1 - p), depth, pull)
        tree = Tree(tree.feature, tree.bound, rate * tree.value)
        total += tree.predict(x)
        grown.append(tree)
    return Forest(start, tuple(grown))

"""Gradient-boosted trees for small tables of small integer features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEVELS = 16  # feature values run from 0 to LEVELS - 1
DEPTH = 3


@dataclass
class BoostedTrees:
    """Binary classifier: logistic loss, full trees of fixed depth, Newton steps in the leaves."""

    rounds: int = 40
    rate: float = 0.3
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    @staticmethod
    def _leaves(features: np.ndarray, columns: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        node = np.zeros(len(features), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (features[np.arange(len(features)), columns[node]] > cuts[node])
        return node - (2**DEPTH - 1)

    def margins(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(len(features))
        for columns, cuts, values in self.trees:
            total += values[self._leaves(features, columns, cuts)]
        return total

    def fit(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        margin = np.zeros(len(labels))
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-margin))
            slope, curve = labels - chance, chance * (1 - chance) + 1e-6
            columns, cuts = np.zeros(2**DEPTH - 1, np.int64), np.full(2**DEPTH - 1, LEVELS)
            node = np.zeros(len(labels), np.int64)
            for level in range(DEPTH):
                first, width = 2**level - 1, 2**level
                best = np.full(width, -np.inf)
                for column in range(features.shape[1]):
                    cell = (node - first) * LEVELS + features[:, column]
                    left = [np.cumsum(np.bincount(cell, w, width * LEVELS).reshape(width, LEVELS), axis=1) for w in (slope, curve)]
                    whole = [s[:, -1:] for s in left]
                    gain = left[0] ** 2 / (left[1] + 1) + (whole[0] - left[0]) ** 2 / (whole[1] - left[1] + 1)
                    cut = gain.argmax(axis=1)
                    top = gain[np.arange(width), cut]
                    better = top > best + 1e-9
                    best[better], columns[first:][:width][better], cuts[first:][:width][better] = top[better], column, cut[better]
                node = 2 * node + 1 + (features[np.arange(len(labels)), columns[node]] > cuts[node])
            leaf = node - (2**DEPTH - 1)
            values = self.rate * np.bincount(leaf, slope, 2**DEPTH) / (np.bincount(leaf, curve, 2**DEPTH) + 1)
            self.trees.append((columns, cuts, values))
            margin += values[leaf]
        return self

"""Gradient-boosted trees for a yes-or-no label, for models that are fitted on a small sample."""

from __future__ import annotations

import numpy as np

TREES, DEPTH, RATE, CUTS = 30, 3, 0.3, 16


class BoostedTrees:
    """Complete trees of `DEPTH` levels: per tree, a feature and a cut for each inner node and a value for each leaf."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray) -> None:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, CUTS + 1)[:-1])) for column in rows.T]
        tests = [(f, cut) for f, values in enumerate(cuts) for cut in values]
        above = np.array([rows[:, f] > cut for f, cut in tests])
        self.trees, scores = [], np.zeros(len(rows))
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-scores))
            slope, bend = labels - chance, chance * (1 - chance)
            leaf, splits = np.zeros(len(rows), int), []
            for level in range(DEPTH):
                chosen = []
                for node in range(1 << level):
                    here = leaf == node
                    up, up_bend = above[:, here] @ slope[here], above[:, here] @ bend[here]
                    down, down_bend = slope[here].sum() - up, bend[here].sum() - up_bend
                    chosen.append(int(np.argmax(up**2 / (up_bend + 1) + down**2 / (down_bend + 1))))
                splits += chosen
                leaf = 2 * leaf + above[np.array(chosen)[leaf], np.arange(len(rows))]
            total, weight = (np.bincount(leaf, x, 1 << DEPTH) for x in (slope, bend))
            values = RATE * total / (weight + 1)
            scores += values[leaf]
            self.trees.append((np.array([tests[s][0] for s in splits]), np.array([tests[s][1] for s in splits]), values))

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of a yes for each row."""
        scores, each = np.zeros(len(rows)), np.arange(len(rows))
        for features, cuts, values in self.trees:
            leaf = np.zeros(len(rows), int)
            for level in range(DEPTH):
                node = (1 << level) - 1 + leaf
                leaf = 2 * leaf + (rows[each, features[node]] > cuts[node])
            scores += values[leaf]
        return scores

"""Vectorized batch inference for tree ensembles, evaluated one tree at a time.

MLlib evaluates all trees for one row before moving to the next, and hundreds of trees do not fit in the CPU cache.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from crewlens.ml.masks import MASKED_LEVELS, pack_bits, route_rows

BLOCK_ROWS = 16_384

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Tree:
    """An array-backed decision tree. A right child directly follows its left sibling, and a leaf points to itself."""

    def __init__(self, nodes: pa.Table, vote_cols: Sequence[str] = ("stay", "leave")):
        """Build a tree from ``nodes`` sorted by ID, root first. Leaves have negative ``left`` and ``right`` values.

        ``vote_cols`` names the columns holding the leaf values that are added to each row's totals.
        """
        children = np.column_stack([nodes["left"], nodes["right"]])
        is_leaf = children[:, 0] < 0
        levels = [np.array([0])]
        while len(parents := levels[-1][~is_leaf[levels[-1]]]):
            levels.append(children[parents].ravel())
        bfs_order = np.concatenate(levels)
        bfs_index = bfs_order.argsort()
        self.depth = len(levels) - 1
        self.left = np.where(is_leaf, bfs_index, bfs_index[children[:, 0]])[bfs_order]
        self.feature = np.where(is_leaf, 0, nodes["feature"])[bfs_order].astype(np.intp)
        self.threshold = np.where(is_leaf, np.inf, nodes["threshold"])[bfs_order]
        self.votes = np.column_stack([nodes[name] for name in vote_cols])[bfs_order]
        self.masked_levels = min(self.depth, MASKED_LEVELS)

    def upper_nodes(self) -> np.ndarray:
        """Return the nodes down to ``masked_levels`` in heap layout: root at 1, children of n at 2n and 2n + 1."""
        nodes = np.zeros(2 << self.masked_levels, np.intp)
        for level in range(self.masked_levels):
            parents = nodes[1 << level : 2 << level]
            left = self.left[parents]
            nodes[2 << level : 4 << level] = np.column_stack(
                [left, left + (left != parents)]
            ).ravel()
        return nodes

    def leaves(self, feature_matrix: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each row's leaf index, resuming traversal from the ``nodes`` reached after the masked levels."""
        values = feature_matrix.ravel()
        row_offsets = np.arange(len(feature_matrix)) * feature_matrix.shape[1]
        for _ in range(self.masked_levels, self.depth):
            goes_right = values.take(
                self.feature.take(nodes) + row_offsets
            ) > self.threshold.take(nodes)
            nodes = self.left.take(nodes) + goes_right
        return nodes


class Ensemble:
    """A tree ensemble. The trees share a few hundred distinct splits, so each is evaluated only once per row."""

    def __init__(self, trees: Sequence[Tree]):
        upper_nodes = [tree.upper_nodes() for tree in trees]
        splits = [
            np.column_stack([tree.feature[nodes], tree.threshold[nodes]])
            for tree, nodes in zip(trees, upper_nodes)
        ]
        unique_splits, split_indices = np.unique(
            np.vstack(splits), axis=0, return_inverse=True
        )
        features, thresholds = unique_splits.T
        self.trees = trees
        self.thresholds = {
            int(feature): thresholds[features == feature, None]
            for feature in np.unique(features)
        }
        self.splits = np.split(
            split_indices.ravel(),
            np.cumsum([len(nodes) for nodes in upper_nodes[:-1]], dtype=int),
        )
        self.ends = [nodes[len(nodes) // 2 :] for nodes in upper_nodes]

    def leave_probability(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's attrition probability: the fraction of the forest's votes for the positive class."""
        votes = self.total_votes(feature_matrix)
        totals = votes.sum(axis=1)
        return votes[:, 1] / np.where(totals > 0, totals, 1)

    def total_votes(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Sum each row's leaf votes in tree order, matching MLlib's summation order for random forests."""
        votes = np.zeros((len(feature_matrix), self.trees[0].votes.shape[1]))
        for start in range(0, len(feature_matrix), BLOCK_ROWS):
            block = feature_matrix[start : start + BLOCK_ROWS]
            totals = votes[start : start + BLOCK_ROWS]
            columns = block.T.copy()
            split_masks = np.vstack(
                [
                    pack_bits(columns[feature] > thresholds)
                    for feature, thresholds in self.thresholds.items()
                ]
            )
            for tree, split_indices, frontier_nodes in zip(
                self.trees, self.splits, self.ends
            ):
                path = route_rows(
                    split_masks, split_indices, tree.masked_levels, len(block)
                )
                if tree.depth == tree.masked_levels:
                    totals += tree.votes.take(frontier_nodes, axis=0).take(path, axis=0)
                else:
                    totals += tree.votes.take(
                        tree.leaves(block, frontier_nodes.take(path)), axis=0
                    )
        return votes

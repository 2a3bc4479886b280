"""Level-wise, histogram-based gradient boosting that reproduces MLlib's split candidates, sampling and split rules.

MLlib allocates several objects per row at every level of every tree, and runs two stages with one task per block. Here
each row is stored as one byte per feature plus a residual, and each level runs as one stage with one task per core.
"""

import math
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.ml import draws, residuals
from crewlens.ml.forest import bin_partitions
from crewlens.ml.masks import MASKED_LEVELS
from crewlens.ml.saving import save_ensemble
from crewlens.sources.scratch import Iterated

# Below this row count, MLlib's built-in fit is faster because it launches no Python tasks.
MIN_ROWS = 200_000

# Tasks aggregate runs of consecutive blocks, so a level yields at most this many histograms regardless of data size.
MAX_RUNS = 256

_ALL_LEFT = 255


def should_boost_level_wise(size: int, estimator: GBTClassifier) -> bool:
    """Return whether :func:`fit_boosted_trees` is worthwhile for ``size`` rows and supports the estimator's depth."""
    return size >= MIN_ROWS and 0 < estimator.getMaxDepth() <= MASKED_LEVELS


def fit_boosted_trees(rows: DataFrame, estimator: GBTClassifier, path: str) -> None:
    """Fit ``estimator``'s trees on ``rows`` and save them to a new directory as an MLlib model."""
    spark = rows.sparkSession
    candidates = draws.split_candidates(rows, estimator)
    weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
    n_blocks = rows.rdd.getNumPartitions()
    blocks_per_run = math.ceil(n_blocks / MAX_RUNS)
    n_tasks = min(
        math.ceil(n_blocks / blocks_per_run), spark.sparkContext.defaultParallelism
    )
    binned_df = bin_partitions(rows, candidates).repartitionById(
        n_tasks, (F.col("block") / blocks_per_run).cast("int")
    )
    initial_rdd = binned_df.sortWithinPartitions("block").rdd.map(
        partial(residuals.first_block, len(candidates))
    )
    nodes = []
    with Iterated(spark, initial_rdd) as blocks:
        for tree_id, weight in enumerate(weights):
            seed, tree = estimator.getSeed() + tree_id, _Tree(estimator, candidates)
            samples = blocks.current.map(
                partial(
                    residuals.sample, seed, estimator.getSubsamplingRate(), tree_id == 0
                )
            )
            try:
                tree.grow(
                    samples.persist(StorageLevel.MEMORY_AND_DISK_DESER),
                    seed,
                    blocks_per_run,
                )
            finally:
                samples.unpersist()
            nodes += [(tree_id, *node) for node in tree.subtree(1, 0)]
            blocks.advance(
                partial(
                    residuals.moved, tree.feature, tree.cut, tree.predictions() * weight
                )
            )
    model_classes = (
        "classification.GBTClassificationModel",
        "regression.DecisionTreeRegressionModel",
    )
    save_ensemble(
        spark, path, estimator, model_classes, len(candidates), weights, nodes
    )


class _Tree:
    """A regression tree stored as arrays indexed by node. The root is node 1, and node n has children 2n and 2n + 1.

    ``tallies`` holds each node's impurity statistics: row count, sum of residuals and sum of squared residuals.
    """

    def __init__(self, estimator: GBTClassifier, candidates: list[np.ndarray]):
        self.candidates = candidates
        self.depth = estimator.getMaxDepth()
        self.cuts = np.array([len(thresholds) for thresholds in candidates])
        self.features_per_node = math.ceil(
            float(estimator.getFeatureSubsetStrategy()) * len(candidates)
        )
        self.feature, self.cut = np.zeros(1 << self.depth, np.intp), np.full(
            1 << self.depth, _ALL_LEFT, np.uint8
        )
        self.gain, self.tallies = np.zeros(2 << self.depth), np.zeros(
            (3, 2 << self.depth)
        )

    def grow(self, samples: RDD, seed: int, blocks_per_run: int) -> None:
        """Grow the tree level by level, running one Spark job per level."""
        nodes = np.array([1])
        seeds = draws.node_seeds(seed)
        n_bins = self.cuts.max().item() + 1
        for level_start in (1 << depth for depth in range(self.depth)):
            node_seeds = np.fromiter(seeds, np.uint64, len(nodes))
            feature_subsets = draws.feature_subsets(
                node_seeds, len(self.cuts), self.features_per_node
            )
            node_offsets = nodes[:, None] - level_start
            feature_mask = np.zeros((len(self.cuts), level_start), bool)
            feature_mask[feature_subsets, node_offsets] = True
            build_histograms = partial(
                residuals.tally,
                self.feature[:level_start],
                self.cut[:level_start],
                feature_mask,
                n_bins,
                blocks_per_run,
            )
            histogram = np.zeros((3, *feature_mask.shape, n_bins))
            histogram[:, feature_mask] = _added_in_order(
                samples.mapPartitions(build_histograms).collect()
            )
            self._split(
                nodes, feature_subsets, histogram[:, feature_subsets, node_offsets]
            )
            children = (2 * nodes[self.gain[nodes] > 0, None] + [0, 1]).ravel()
            nodes = children[
                np.abs(_variance(self.tallies[:, children])) >= np.finfo(float).eps
            ][::-1]
            if not len(nodes):
                break

    def predictions(self) -> np.ndarray:
        """Return, for each position in the deepest level, the mean residual of the leaf at or above it."""
        nodes = np.arange(1 << self.depth, 2 << self.depth)
        for _ in range(self.depth):
            nodes = np.where(self.gain[nodes // 2] > 0, nodes, nodes // 2)
        return self.tallies[1, nodes] / np.maximum(self.tallies[0, nodes], 1)

    def subtree(self, node: int, start_id: int) -> list[tuple]:
        """Return a subtree's rows in pre-order from ``start_id``, merging sibling leaves with equal predictions."""
        count, residual_sum, _ = stats = self.tallies[:, node].tolist()
        prediction = residual_sum / max(count, 1)
        gain = self.gain.item(node)
        # MLlib uses an impurity of -1 to mark a leaf with no valid split.
        impurity_fields = (
            -1.0 if gain < 0 else _variance(self.tallies[:, node]).item(),
            stats,
            int(count),
        )
        if gain > 0:
            left = self.subtree(2 * node, start_id + 1)
            right = self.subtree(2 * node + 1, start_id + 1 + len(left))
            (left_id, left_prediction, *_), (right_id, right_prediction, *_) = (
                left[0],
                right[0],
            )
            if len(left) + len(right) > 2 or left_prediction != right_prediction:
                feature = self.feature.item(node)
                split = (
                    gain,
                    left_id,
                    right_id,
                    feature,
                    self.candidates[feature].item(self.cut.item(node)),
                )
                return [(start_id, prediction, *impurity_fields, *split), *left, *right]
            prediction = left_prediction
        return [(start_id, prediction, *impurity_fields, -1.0, -1, -1, -1, None)]

    def _split(
        self, nodes: np.ndarray, feature_subsets: np.ndarray, histogram: np.ndarray
    ) -> None:
        node_idx = np.arange(len(nodes))
        n_splits = self.cuts[feature_subsets]
        n_bins = histogram.shape[-1]
        left = histogram.cumsum(axis=-1)
        right = left[..., -1:] - left
        if nodes[0] == 1:
            self.tallies[:, 1] = (left + right)[:, 0, (n_splits > 0).argmax(), 0]
        is_valid = (np.minimum(left[0], right[0]) > 0) & (
            np.arange(n_bins) < n_splits[..., None]
        )
        count = np.maximum(left[0] + right[0], 1)
        parent_impurity = _variance(self.tallies[:, nodes, None, None])
        gain = (
            parent_impurity
            - left[0] / count * _variance(left)
            - right[0] / count * _variance(right)
        )
        gain = np.where(is_valid, gain, -1).reshape(len(nodes), -1)
        best_feature_idx, best_bin = np.divmod(gain.argmax(axis=1), n_bins)
        self.gain[nodes], self.feature[nodes] = (
            gain.max(axis=1),
            feature_subsets[node_idx, best_feature_idx],
        )
        self.cut[nodes] = np.where(self.gain[nodes] > 0, best_bin, _ALL_LEFT)
        self.tallies[:, 2 * nodes] = left[:, node_idx, best_feature_idx, best_bin]
        self.tallies[:, 2 * nodes + 1] = right[:, node_idx, best_feature_idx, best_bin]


def _added_in_order(histograms: list[residuals.Histogram]) -> np.ndarray:
    counts = np.zeros(histograms[0][1].shape)
    sums = np.zeros(counts.shape, complex)
    for _, partial_counts, partial_sums in sorted(
        histograms, key=lambda histogram: histogram[0]
    ):
        counts += partial_counts
        sums[partial_counts > 0] += partial_sums
    return np.array([counts, sums.real, sums.imag])


def _variance(tallies: np.ndarray) -> np.ndarray:
    count = np.maximum(tallies[0], 1)
    return (tallies[2] - tallies[1] * tallies[1] / count) / count

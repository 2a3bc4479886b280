"""Level-wise, histogram-based random forest training that processes each block of rows one tree at a time.

MLlib passes each row through every tree and caches kilobytes per row. Here a row takes one byte per feature and about
two bits per tree, and the active histogram stays in the CPU cache. The resulting trees are identical to MLlib's.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.ml import draws, histograms
from crewlens.ml.histograms import (
    BLOCK_RECORD_SCHEMA,
    SPLIT_SCHEMA,
    Frontier,
    Level,
    gini,
)
from crewlens.ml.saving import save_ensemble
from crewlens.sources.scratch import checkpoint, released_afterwards

# Below this threshold, MLlib's built-in fit is faster because it launches no Python tasks.
MIN_ROWS_TIMES_TREES = 15_000_000


def should_grow_level_wise(
    df: DataFrame, num_rows: int, estimator: RandomForestClassifier
) -> bool:
    """Return whether the workload justifies :func:`grow` and a level's histograms fit the estimator's memory limit."""
    num_trees = estimator.getNumTrees()
    max_depth = estimator.getMaxDepth()
    if num_rows * num_trees < MIN_ROWS_TIMES_TREES or max_depth == 0:
        return False
    node_bytes = (
        _features_per_node(len(df.first().features)) * estimator.getMaxBins() * 2 * 8
    )
    return (
        num_trees * 2 ** (max_depth - 1) * node_bytes
        <= estimator.getMaxMemoryInMB() * 2**20
    )


def grow(
    df: DataFrame, estimator: RandomForestClassifier, class_weights: tuple[float, float]
) -> "GrownForest":
    """Train the same forest that ``estimator`` would fit on ``df``, with each row weighted by its class."""
    spark = df.sparkSession
    num_trees = estimator.getNumTrees()
    seed = estimator.getSeed()
    candidates = draws.split_candidates(df, estimator)
    num_splits = np.array([len(thresholds) for thresholds in candidates])
    forest = GrownForest(estimator, candidates)
    seeds = draws.node_seeds(seed)
    active = {tree: np.array([1]) for tree in reversed(range(num_trees))}
    with released_afterwards(spark):
        blocks_df = _build_blocks(df, candidates, num_trees, seed)
        for depth in range(estimator.getMaxDepth()):
            offsets = np.cumsum([len(nodes) for nodes in active.values()])
            node_seeds = np.fromiter(seeds, np.uint64, offsets[-1])
            subsets = np.split(
                draws.feature_subsets(
                    node_seeds, len(num_splits), _features_per_node(len(num_splits))
                ),
                offsets,
            )
            frontiers = {
                tree: forest.frontier(tree, depth, active[tree], subset)
                for tree, subset in zip(active, subsets)
            }
            level = Level(
                depth,
                frontiers,
                num_splits,
                np.array(class_weights),
                estimator.getMinInstancesPerNode(),
            )
            forest.add(_best_splits(blocks_df, level))
            queued = (
                (tree, forest.impure_children(tree, active[tree]))
                for tree in draws.tree_order(spark, active)
            )
            active = {
                tree: nodes[::-1].copy()
                for tree, nodes in reversed(list(queued))
                if len(nodes)
            }
            if not active:
                break
    return forest


def bin_partitions(df: DataFrame, candidates: list[np.ndarray]) -> DataFrame:
    """Pack each partition of ``df`` into one block record of binned features and labels."""
    points_df = df.select("label", vector_to_array("features").alias("features"))
    return points_df.mapInArrow(
        partial(histograms.binned_rows, candidates), BLOCK_RECORD_SCHEMA
    )


class GrownForest:
    """A forest stored as arrays indexed by tree and node. The root is node 1, and node n has children 2n and 2n + 1."""

    def __init__(self, estimator: RandomForestClassifier, candidates: list[np.ndarray]):
        self.estimator = estimator
        self.candidates = candidates
        shape = estimator.getNumTrees(), 2 << estimator.getMaxDepth()
        self.feature = np.zeros(shape, np.intp)
        self.cut = np.zeros(shape, np.uint8)
        self.gain = np.zeros(shape)
        self.tallies = np.zeros((3, *shape))

    def frontier(
        self, tree: int, depth: int, nodes: np.ndarray, feature_subsets: np.ndarray
    ) -> Frontier:
        """Return the state a task needs to split ``nodes`` at ``depth`` using their ``feature_subsets``."""
        top_levels = tree, slice(2 << depth)
        return Frontier(
            self.feature[top_levels],
            self.cut[top_levels],
            nodes,
            feature_subsets,
            self.tallies[:, tree, nodes],
        )

    def add(self, splits: pa.Table) -> None:
        """Record a level's best splits. A node without a positive gain is a leaf."""
        tree = splits["tree"].to_numpy()
        node = splits["node"].to_numpy()
        for name, values in {
            "feature": self.feature,
            "cut": self.cut,
            "gain": self.gain,
        }.items():
            values[tree, node] = splits[name].to_numpy()
        split_stats = (
            splits["tallies"].combine_chunks().flatten().to_numpy().reshape(-1, 3, 3)
        )
        self.tallies[:, tree, np.array([node, 2 * node, 2 * node + 1])] = split_stats.T

    def impure_children(self, tree: int, nodes: np.ndarray) -> np.ndarray:
        """Return the children of ``nodes`` that contain both classes."""
        children = (2 * nodes[self.gain[tree, nodes] > 0, None] + [0, 1]).ravel()
        return children[
            np.abs(gini(self.tallies[:, tree, children])) >= np.finfo(float).eps
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the forest to a new folder in MLlib's model format."""
        tree_ids = range(len(self.gain))
        # MLlib uses an impurity of -1 to mark a leaf that had no valid split.
        impurity = np.where(self.gain < 0, -1, gini(self.tallies))
        nodes = [
            row for tree in tree_ids for row in self._subtree(tree, 1, 0, impurity)
        ]
        class_names = (
            "classification.RandomForestClassificationModel",
            "classification.DecisionTreeClassificationModel",
        )
        save_ensemble(
            spark,
            path,
            self.estimator,
            class_names,
            len(self.candidates),
            [1.0] * len(tree_ids),
            nodes,
        )

    def _subtree(
        self, tree: int, node: int, start_id: int, impurity: np.ndarray
    ) -> list[tuple]:
        """Return a subtree's rows in pre-order from ``start_id``, merging sibling leaves that predict the same class."""
        stay_weight, leave_weight, count = self.tallies[:, tree, node].tolist()
        prediction = float(leave_weight > stay_weight)
        stats = (impurity.item(tree, node), [stay_weight, leave_weight], int(count))
        if (gain := self.gain.item(tree, node)) > 0:
            left = self._subtree(tree, 2 * node, start_id + 1, impurity)
            right = self._subtree(
                tree, 2 * node + 1, start_id + 1 + len(left), impurity
            )
            (_, left_id, left_class, *_), (_, right_id, right_class, *_) = (
                left[0],
                right[0],
            )
            if len(left) + len(right) > 2 or left_class != right_class:
                feature = self.feature.item(tree, node)
                split = (
                    gain,
                    left_id,
                    right_id,
                    feature,
                    self.candidates[feature].item(self.cut.item(tree, node)),
                )
                return [(tree, start_id, prediction, *stats, *split), *left, *right]
            prediction = left_class
        return [(tree, start_id, prediction, *stats, -1.0, -1, -1, -1, None)]


def _features_per_node(num_features: int) -> int:
    return math.ceil(math.sqrt(num_features))


def _build_blocks(
    df: DataFrame, candidates: list[np.ndarray], num_trees: int, seed: int
) -> DataFrame:
    """Co-locate each input partition's binned rows and per-tree bootstrap counts in one output partition."""
    binned_df = bin_partitions(df, candidates)
    counts_df = draws.bootstrap_counts(df, num_trees, seed).mapInArrow(
        partial(histograms.drawn_counts, num_trees), BLOCK_RECORD_SCHEMA
    )
    return checkpoint(
        binned_df.union(counts_df).repartitionById(df.rdd.getNumPartitions(), "block")
    )


def _best_splits(blocks_df: DataFrame, level: Level) -> pa.Table:
    num_partitions = min(
        len(level.frontiers), blocks_df.sparkSession.sparkContext.defaultParallelism
    )
    histograms_df = blocks_df.mapInArrow(
        level.tally, BLOCK_RECORD_SCHEMA
    ).repartitionById(num_partitions, "tree")
    return (
        histograms_df.sortWithinPartitions("tree", "block")
        .mapInArrow(level.split, SPLIT_SCHEMA)
        .toArrow()
    )

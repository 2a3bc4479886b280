"""Tests comparing histogram-based random forest training with MLlib. All data is synthetic."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from crewlens.ml.features import LABEL
from crewlens.ml.histograms import Block, Frontier
from crewlens.ml.learners import Forest, TrainingSet
from crewlens.sources.scratch import released_afterwards, new_scratch_folder
from tests.helpers import create_df


def make_training_set(spark, num_rows, cardinalities, positive_rate=0.3):
    """Build a training set with the given feature cardinalities, where the first feature correlates with the label."""
    rng = np.random.default_rng(0)
    features = rng.integers(0, cardinalities, (num_rows, len(cardinalities))).astype(
        float
    )
    labels = rng.random(num_rows) < positive_rate * (
        0.2 + 1.6 * features[:, 0] / cardinalities[0]
    )
    rows = list(zip(range(num_rows), labels.astype(int).tolist(), features.tolist()))
    return TrainingSet.of(
        create_df(spark, f"id long, {LABEL} int, features array<double>", rows),
        num_rows,
    )


def nodes(spark, model):
    with released_afterwards(spark):
        path = new_scratch_folder(spark, "forest")
        model.save(path)
        return {
            (row.treeID, row.nodeData.id): row.nodeData
            for row in spark.read.parquet(f"{path}/data").collect()
        }


@pytest.mark.parametrize(
    ("size", "ranges", "leavers", "forest"),
    [
        (12_000, [500, 9999, 2, 1, 20, 2, 70, 4, 2, 9], 0.3, Forest(trees=40, depth=5)),
        (300, [40, 1, 1, 1, 3], 0.4, Forest(trees=3, seed=-7)),
        (50, [9], 0, Forest(trees=1)),
    ],
    ids=["several blocks", "constant features and small leaves", "one class"],
)
def test_histogram_forest_nodes_match_mllib(spark, size, ranges, leavers, forest):
    training_set = make_training_set(spark, size, ranges, leavers)
    expected = forest.fit(training_set)
    with patch("crewlens.ml.forest.MIN_ROWS_TIMES_TREES", 0), patch.object(
        RandomForestClassifier, "fit", None
    ):
        actual = forest.fit(training_set)
    assert nodes(spark, actual) == nodes(spark, expected)
    assert actual.featureImportances == expected.featureImportances


def test_large_forest_bypasses_mllib_fit_and_bootstraps_from_all_rows(spark):
    training_set = make_training_set(spark, 50_000, [100, 7])
    with patch.object(RandomForestClassifier, "fit", None):
        fitted_nodes = nodes(spark, Forest(depth=1).fit(training_set))
    assert [
        fitted_nodes[tree_id, 0].rawCount for tree_id in range(300)
    ] == pytest.approx([50_000] * 300, rel=0.03)


@pytest.mark.parametrize("depth", [0, 3, 8, 10])
def test_bitmask_histograms_match_per_row_traversal(depth):
    rng = np.random.default_rng(1)
    num_rows = 1001
    class_weights = np.array([0.61, 2.7])
    columns = np.vstack(
        [rng.integers(0, 9, (5, num_rows)), rng.integers(0, 2, num_rows)]
    ).astype(np.uint8)
    counts = rng.integers(0, 256, num_rows, np.uint8)
    node_ids = np.arange(1 << depth, 2 << depth)
    split_features = rng.integers(0, 5, 2 << depth)
    split_bins = rng.integers(0, 8, 2 << depth, np.uint8)
    candidate_features = rng.integers(0, 5, (len(node_ids), 2))
    expected = np.zeros((len(node_ids), 2, 9, 2))
    for (*bins, label), count in zip(columns.T, counts):
        node = 1
        for _ in range(depth):
            node = 2 * node + (bins[split_features[node]] > split_bins[node])
        for i, feature in enumerate(candidate_features[node - len(node_ids)]):
            expected[node - len(node_ids), i, bins[feature], label] += (
                count * class_weights[label]
            )
    count_bit_planes = np.packbits(np.unpackbits(counts[None], axis=0), axis=1)
    frontier = Frontier(
        split_features,
        split_bins,
        node_ids,
        candidate_features,
        np.zeros((3, len(node_ids))),
    )
    assert np.array_equal(
        Block(columns, 9).weights(frontier, depth, count_bit_planes, class_weights),
        expected,
    )

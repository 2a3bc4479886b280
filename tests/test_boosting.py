"""Tests for histogram-based gradient boosting against MLlib's GBTClassifier. All data is synthetic."""

from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array

from crewlens.ml import boosting
from crewlens.ml.learners import Boosting, boosted_scorer
from tests.test_forest import nodes, make_training_set


def boosted_by_levels(learner, data):
    with patch.object(boosting, "MIN_ROWS", 0), patch.object(
        GBTClassifier, "fit", None
    ):
        return learner.fit(data)


def assert_same_trees(spark, model, expected_model):
    actual_nodes = nodes(spark, model)
    expected_nodes = nodes(spark, expected_model)
    assert model.treeWeights == expected_model.treeWeights
    for field in ("split", "leftChild", "rightChild", "rawCount"):
        assert {key: node[field] for key, node in actual_nodes.items()} == {
            key: node[field] for key, node in expected_nodes.items()
        }
    for field in ("prediction", "impurity", "gain"):
        expected_values = [node[field] for node in expected_nodes.values()]
        assert [actual_nodes[key][field] for key in expected_nodes] == pytest.approx(
            expected_values, rel=0, abs=1e-12
        )


@pytest.mark.parametrize(
    ("size", "ranges", "leavers", "learner"),
    [
        (
            12_000,
            [500, 9999, 2, 1, 20, 2, 70, 4, 2, 9],
            0.3,
            Boosting(trees=12, depth=3),
        ),
        (300, [40, 1, 1, 1, 3], 0.4, Boosting(trees=2, feature_share=0.5, seed=-7)),
        (50, [9], 0, Boosting(trees=2, row_share=1, feature_share=1)),
    ],
    ids=["several blocks", "constant features and small leaves", "one class"],
)
def test_tree_nodes_match_mllib(spark, size, ranges, leavers, learner):
    data = make_training_set(spark, size, ranges, leavers)
    assert_same_trees(spark, boosted_by_levels(learner, data), learner.fit(data))


def test_large_dataset_uses_histograms_and_samples_from_all_rows_each_round(spark):
    data = make_training_set(spark, 200_000, [100, 7])
    with patch.object(GBTClassifier, "fit", None):
        tree_nodes = nodes(spark, Boosting(trees=3, depth=1).fit(data))
    assert [tree_nodes[tree, 0].rawCount for tree in range(3)] == pytest.approx(
        [160_000] * 3, rel=0.005
    )


def test_histogram_count_does_not_grow_with_block_count(spark):
    data = make_training_set(spark, 8_000, [50, 7, 3])
    learner = Boosting(trees=2, depth=2)
    merge_patch = patch.object(
        boosting, "_added_in_order", wraps=boosting._added_in_order
    )
    with patch.object(boosting, "MAX_RUNS", 3), merge_patch as merge_spy:
        model = boosted_by_levels(learner, data)
    assert {len(call.args[0]) for call in merge_spy.call_args_list} == {3}
    assert_same_trees(spark, model, learner.fit(data))


def test_fit_cleans_up_cached_rdds_and_checkpoints(spark):
    data = make_training_set(spark, 100, [9, 4])
    sc = spark.sparkContext

    def get_persisted_resources():
        return {
            *Path(urlparse(sc.getCheckpointDir()).path).iterdir(),
            *sc._jsc.getPersistentRDDs(),
        }

    before = get_persisted_resources()
    boosted_by_levels(Boosting(trees=22, depth=1), data)
    assert get_persisted_resources() <= before


@pytest.mark.parametrize("fit", [Boosting.fit, boosted_by_levels])
def test_batch_scoring_matches_mllib_probabilities(spark, fit):
    data = make_training_set(spark, 500, [60, 9])
    model = fit(Boosting(trees=3, depth=4), data)
    features = vector_to_array("features")
    score_columns = (
        boosted_scorer(spark, model)(features[0], features[1]),
        vector_to_array("probability")[1],
    )
    actual, expected = zip(*model.transform(data.rows).select(*score_columns).collect())
    assert actual == pytest.approx(expected, rel=0, abs=1e-14)

"""Tests for resource usage and parallelism in model training and scoring. All employee data is synthetic."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from crewlens.ml import training
from crewlens.ml.features import LABEL, FeatureSet
from crewlens.ml.learners import Boosting, Forest
from crewlens.ml.model import ModelStore
from crewlens.sources import files
from crewlens.sources.scratch import checkpoint
from tests.helpers import create_df, get_physical_plan, collect_sorted

FEATURES = FeatureSet(("age", "salary"), ("city",))
FOREST = Forest(trees=5, depth=4)


@pytest.fixture(scope="module")
def people(spark):
    samples = np.random.default_rng(0).integers(0, [40, 90, 4, 60], (400, 4)).tolist()
    rows = [
        (
            str(n),
            int(age + salary + 9 * city + noise < 90),
            20 + age,
            salary or None,
            "ABCD"[city],
            None,
        )
        for n, (age, salary, city, noise) in enumerate(samples)
    ]
    return create_df(
        spark,
        f"employee_id string, {LABEL} int, age int, salary int, city string, termdate date",
        rows,
    )


@pytest.fixture
def running_fits(monkeypatch):
    """Record which learners are running as each fit starts, with the row threshold lowered so test data counts as large."""
    original_fit = training._fit_behind
    active_learners = []
    snapshots = []

    def fit_spy(encoder, learner, data):
        active_learners.append(learner.name)
        snapshots.append(sorted(active_learners))
        try:
            return original_fit(encoder, learner, data)
        finally:
            active_learners.remove(learner.name)

    monkeypatch.setattr(training, "_fit_behind", fit_spy)
    monkeypatch.setattr(training, "SIDE_BY_SIDE_ROWS", 100, raising=False)
    return snapshots


def test_large_folds_are_fitted_sequentially(people, running_fits):
    scores_df = training.cross_validate(people, FOREST, 2, FEATURES)
    assert running_fits == [["RandomForest"]] * 2
    assert collect_sorted(scores_df.select("employee_id")) == collect_sorted(
        people.select("employee_id")
    )


def test_fit_deletes_training_data_checkpoint(spark, people, monkeypatch):
    original_fit, checkpoint_paths = Forest.fit, []

    def fit_spy(forest, data):
        checkpoint_paths.append(
            data.rows._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
        )
        assert files.exists(spark, checkpoint_paths[0])
        return original_fit(forest, data)

    monkeypatch.setattr(Forest, "fit", fit_spy)
    model = training.fit(people, FOREST, FEATURES)
    assert not files.exists(spark, checkpoint_paths[0])
    assert len(model.predict(people).collect()) == 400


def test_large_forest_is_not_fitted_concurrently_with_gbt(people, running_fits):
    selection = training.select_model(
        people, (Boosting(trees=2, depth=2), FOREST), FEATURES
    )
    assert all(
        names == ["RandomForest"] for names in running_fits if "RandomForest" in names
    )
    assert collect_sorted(selection.comparison.select("model_name")) == [
        ("GBT",),
        ("RandomForest",),
    ]


@pytest.mark.parametrize(
    "forest",
    [Forest(trees=12), Forest(trees=2, depth=0)],
    ids=["uneven trees", "bare roots"],
)
def test_vectorized_forest_scoring_matches_mllib(spark, people, forest):
    model = training.fit(people, forest, FEATURES)
    # Increments of 0.5 hit the split thresholds, which lie between the integer training values.
    steps = F.explode(F.sequence(F.lit(0), F.lit(100)))
    test_df = people.withColumn("step", steps).withColumn(
        "salary", F.col("salary") + F.col("step") / 2
    )
    test_df = test_df.replace("D", "Never Seen", "city")
    mllib_df = model.classifier.transform(
        model.encoder.assemble(model.encoder.encode(test_df))
    )
    expected = collect_sorted(
        mllib_df.select("employee_id", "step", vector_to_array("probability")[1])
    )
    assert (
        collect_sorted(
            model.predict(test_df).select("employee_id", "step", "probability")
        )
        == expected
    )
    assert model.predict(test_df.filter("step < 0")).collect() == []
    assert "ArrowEvalPython" in get_physical_plan(model.explain(people))


def test_holdout_scoring_uses_all_cores(spark, people, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    model = training.fit(people, FOREST, FEATURES)
    skewed_df = checkpoint(people.repartitionByRange(5, "age")).filter("age < 26")
    predictions_df = training._score_test_set({model.name: model}, skewed_df)
    partition_sizes = [
        size
        for _, size in collect_sorted(
            predictions_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert len(partition_sizes) == 4 and sum(partition_sizes) == skewed_df.count()


def test_loaded_deep_forest_matches_mllib_without_resaving(spark, people, monkeypatch):
    models = ModelStore.scratch(spark)
    noisy_df = people.withColumn(LABEL, F.pmod(F.hash("employee_id"), 2))
    models.save(
        training.fit(noisy_df, Forest(trees=4, depth=12, min_leaf_rows=1), FEATURES)
    )
    model = models.load()
    monkeypatch.setattr(type(model.classifier), "save", None)
    mllib_df = model.classifier.transform(
        model.encoder.assemble(model.encoder.encode(people))
    )
    expected = collect_sorted(
        mllib_df.select("employee_id", vector_to_array("probability")[1])
    )
    assert (
        collect_sorted(model.predict(people).select("employee_id", "probability"))
        == expected
    )
    assert any(
        tree.depth > tree.masked_levels for tree in model.classifier.ensemble.trees
    )

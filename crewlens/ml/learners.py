"""Distributed training and scoring of MLlib random forest and gradient-boosted tree classifiers."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import classification as mllib
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.errors import TooFewExamples
from crewlens.functions.numbers import ratio_or_zero
from crewlens.ml.boosting import fit_boosted_trees, should_boost_level_wise
from crewlens.ml.features import LABEL
from crewlens.ml.forest import grow, should_grow_level_wise
from crewlens.ml.sampling import SEED
from crewlens.ml.trees import Ensemble, Tree
from crewlens.schemas import DOUBLE
from crewlens.session import run_in_parallel
from crewlens.sources.scratch import (
    checkpoint_with_metrics,
    released_afterwards,
    new_scratch_folder,
)

# Rows are sampled per task, so changing these limits changes the model.
# During forest training, a task holds one byte per row per tree.
MIN_ROWS_PER_TASK = 1_000
MAX_ROWS_PER_TASK = 100_000
SMALL_SET_TASKS = 8

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors, partitioned and checkpointed for iterative training, with the row count per class."""

    rows: DataFrame
    counts: tuple[int, int]

    @classmethod
    def of(cls, df: DataFrame, num_rows: int) -> "TrainingSet":
        """Build a training set whose partitioning and sort order depend only on row contents and ``num_rows``.

        MLlib samples per partition, so this ensures that the same rows and seed give the same model on any cluster.
        """
        if not num_rows:
            raise TooFewExamples("There are no rows to train on")
        num_partitions = math.ceil(
            max(
                num_rows / MAX_ROWS_PER_TASK,
                min(SMALL_SET_TASKS, num_rows / MIN_ROWS_PER_TASK),
            )
        )
        partitioned_df = df.repartition(
            num_partitions, *df.columns
        ).sortWithinPartitions(F.xxhash64(*df.columns))
        vectors_df = partitioned_df.select(
            F.col(LABEL).alias("label", metadata=_BINARY_LABEL_METADATA),
            array_to_vector("features").alias("features"),
        )
        train_df, metrics = checkpoint_with_metrics(
            vectors_df, F.sum("label").alias("leavers")
        )
        return cls(train_df, (metrics["rows"] - metrics["leavers"], metrics["leavers"]))


@dataclass(frozen=True)
class Forest:
    """A random forest with balanced class weights."""

    name: ClassVar[str] = "RandomForest"

    trees: int = 300
    depth: int = 8
    min_leaf_rows: int = 5
    seed: int = SEED

    def fit(self, data: TrainingSet) -> "Classifier":
        """Train the random forest."""
        stay_weight, leave_weight = (
            sum(data.counts) / (2 * max(count, 1)) for count in data.counts
        )
        weighted_df = data.rows.withColumn(
            "weight", F.when(F.col("label") == 1, leave_weight).otherwise(stay_weight)
        )
        estimator = _ForestEstimator(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            weightCol="weight",
            cacheNodeIds=True,
            seed=self.seed,
        )
        if not should_grow_level_wise(weighted_df, sum(data.counts), estimator):
            # Copying drops the training summary, which references the session and cannot always be sent to executors.
            return estimator.fit(weighted_df).copy()
        spark = weighted_df.sparkSession
        with released_afterwards(spark):
            path = new_scratch_folder(spark, "forest")
            grow(weighted_df, estimator, (stay_weight, leave_weight)).save(spark, path)
            return load_classifier(spark, self.name, path)


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with log loss. The trees are trained sequentially, so fitting is slow."""

    name: ClassVar[str] = "GBT"

    trees: int = 300
    depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = SEED

    def fit(self, data: TrainingSet) -> "Classifier":
        """Train the gradient-boosted trees."""
        estimator = _BoostingEstimator(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            seed=self.seed,
        )
        if not should_boost_level_wise(sum(data.counts), estimator):
            return estimator.fit(data.rows)
        spark = data.rows.sparkSession
        with released_afterwards(spark):
            path = new_scratch_folder(spark, "boosting")
            fit_boosted_trees(data.rows, estimator, path)
            return load_classifier(spark, self.name, path)


def load_classifier(spark: SparkSession, name: str, path: str) -> "Classifier":
    """Load the saved MLlib model for the learner identified by ``name``."""
    model_cls = {Forest.name: _ForestModel, Boosting.name: _BoostedModel}[name]
    load = getattr(
        spark._jvm, f"org.apache.spark.ml.classification.{model_cls.__base__.__name__}"
    ).load
    results = run_in_parallel(
        spark,
        {
            "model": lambda: model_cls(load(path)),
            "trees": lambda: _load_ensemble(spark, name, path),
        },
    )
    results["model"].ensemble = results["trees"]
    return results["model"]


def forest_scorer(spark: SparkSession, forest: "Classifier") -> Callable[..., Column]:
    """Return a UDF over the encoded feature columns that exactly reproduces ``forest``'s attrition probability."""
    ensemble = _extract_ensemble(spark, Forest.name, forest)

    @F.arrow_udf(DOUBLE)
    def forest_probability(*columns: pa.Array) -> pa.Array:
        return pa.array(
            ensemble.leave_probability(np.stack(columns, axis=1, dtype=float))
        )

    return forest_probability


def boosted_scorer(spark: SparkSession, model: "Classifier") -> Callable[..., Column]:
    """Return a function that maps encoded feature columns to ``model``'s attrition probability, up to rounding error."""
    ensemble = _extract_ensemble(spark, Boosting.name, model)

    @F.arrow_udf(DOUBLE)
    def boosted_margin(*columns: pa.Array) -> pa.Array:
        return pa.array(
            ensemble.total_votes(np.stack(columns, axis=1, dtype=float)).ravel()
        )

    return lambda *columns: 1 / (1 + F.exp(-2 * boosted_margin(*columns)))


def _extract_ensemble(
    spark: SparkSession, name: str, classifier: "Classifier"
) -> Ensemble:
    if classifier.ensemble is not None:
        return classifier.ensemble
    # Saving the model is the only public API that exposes its leaf statistics.
    with released_afterwards(spark):
        path = new_scratch_folder(spark, "trees")
        classifier.save(path)
        return _load_ensemble(spark, name, path)


def _load_ensemble(spark: SparkSession, name: str, path: str) -> Ensemble:
    nodes_df = spark.read.parquet(f"{path}/data")
    if name == Forest.name:
        stay_weight, leave_weight = (
            F.col("nodeData.impurityStats")[label] for label in (0, 1)
        )
        scores = {
            "stay": ratio_or_zero(stay_weight, stay_weight + leave_weight),
            "leave": ratio_or_zero(leave_weight, stay_weight + leave_weight),
        }
    else:
        # MLlib saves these columns without their names.
        nodes_df = nodes_df.join(
            spark.read.parquet(f"{path}/treesMetadata").toDF(
                "treeID", "card", "weights"
            ),
            "treeID",
        )
        scores = {"margin": F.col("nodeData.prediction") * F.col("weights")}
    nodes_df = nodes_df.select(
        "treeID",
        "nodeData.id",
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
        *(score.alias(column) for column, score in scores.items()),
    )
    nodes = nodes_df.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    root_offsets = np.flatnonzero(nodes["id"].to_numpy() == 0)
    return Ensemble(
        [
            Tree(nodes[start:end], list(scores))
            for start, end in pairwise([*root_offsets, len(nodes)])
        ]
    )


# PySpark wraps every tree of a new ensemble model in a Python object, which takes seconds for 300 trees. The four
# MLlib subclasses below skip that step, because the per-tree wrappers are never used here.
class _ForestModel(mllib.RandomForestClassificationModel):
    trees = None
    ensemble: Ensemble | None = None


class _BoostedModel(mllib.GBTClassificationModel):
    trees = None
    ensemble: Ensemble | None = None


class _ForestEstimator(mllib.RandomForestClassifier):
    _create_model = _ForestModel


class _BoostingEstimator(mllib.GBTClassifier):
    _create_model = _BoostedModel


Classifier = _ForestModel | _BoostedModel
Learner = Forest | Boosting

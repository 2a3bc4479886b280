"""Prediction, feature importance and persistence for a fitted attrition model."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.errors import SourceUnavailable
from crewlens.functions.labels import RiskThresholds, is_active, risk_tier
from crewlens.functions.numbers import round_half_even
from crewlens.ml.encoding import Encoder
from crewlens.ml.features import display_name
from crewlens.ml.learners import (
    Classifier,
    Forest,
    boosted_scorer,
    forest_scorer,
    load_classifier,
)
from crewlens.schemas import DOUBLE, BOOLEAN, INT, TEXT, TOP_FACTORS, schema
from crewlens.session import run_in_parallel
from crewlens.sources import files
from crewlens.sources.scratch import create_literal_df, new_temp_path
from crewlens.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

_IMPORTANCE_SCHEMA = schema(
    feature=TEXT,
    feature_no=INT,
    display_name=TEXT,
    importance=DOUBLE,
    rank=INT,
    is_top_factor=BOOLEAN,
)


@dataclass(frozen=True)
class AttritionModel:
    """A fitted classifier and the encoder used to preprocess its training data.

    ``auc`` is this model's holdout AUC. ``selection_auc`` is the AUC of the candidate fitted on class-balanced data
    during model selection, if selection was run.
    """

    name: str
    encoder: Encoder
    classifier: Classifier
    auc: float | None = None
    selection_auc: float | None = None

    @cached_property
    def importances(self) -> dict[str, float]:
        """Normalized impurity-based feature importances; uniform if no tree has a split."""
        values = self.classifier.featureImportances.toArray().tolist()
        return dict(
            zip(
                self.encoder.columns,
                values if any(values) else [1 / len(values)] * len(values),
            )
        )

    @property
    def ranked_features(self) -> list[str]:
        """Feature names by descending importance; ties keep their feature vector order."""
        return sorted(self.importances, key=lambda name: -self.importances[name])

    def importance_table(self) -> DataFrame:
        """Return one row per feature with its global (not per-employee) importance and rank."""
        ranks = {name: rank for rank, name in enumerate(self.ranked_features, 1)}
        rows = [
            (
                name,
                feature_no,
                display_name(name),
                importance,
                ranks[name],
                ranks[name] <= len(TOP_FACTORS),
            )
            for feature_no, (name, importance) in enumerate(self.importances.items(), 1)
        ]
        return create_literal_df(
            self.encoder.codes.sparkSession, rows, _IMPORTANCE_SCHEMA
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Add each row's predicted attrition ``probability``."""
        return self._predict_encoded(
            self._encode_and_spread(features), features.columns
        )

    def score(
        self, features: DataFrame, thresholds: RiskThresholds = RiskThresholds()
    ) -> DataFrame:
        """Score active employees, adding the risk score and tier, the model name and its top three factors."""
        scored_df = self.predict(features.filter(is_active()))
        scored_df = scored_df.withColumn(
            "risk_score", round_half_even(F.col("probability"), 4)
        ).drop("probability")
        factors = [*map(display_name, self.ranked_features), *[""] * len(TOP_FACTORS)]
        return scored_df.withColumns(
            {
                "risk_label": risk_tier(F.col("risk_score"), thresholds),
                **{
                    column: F.lit(factor)
                    for column, factor in zip(TOP_FACTORS.names, factors)
                },
                "model_version": F.lit(self.name),
            }
        )

    def explain(self, features: DataFrame, count: int = 3) -> DataFrame:
        """Return the ``count`` features that raise each active employee's score the most, one row per feature.

        A feature's ``contribution`` is the drop in score when only that feature is replaced with its baseline: the
        median if numeric, the mode if categorical. A low-risk employee may have fewer than ``count`` positive
        contributions; ``raises_score`` is false on the remaining rows.
        """
        columns = self.encoder.columns
        baselines = self.encoder.typical
        encoded_df = self._encode_and_spread(features.filter(is_active())).select(
            "employee_id", *columns.values()
        )
        ablated_feature = F.col("feature")
        ablations_df = encoded_df.withColumn(
            "feature", F.explode(F.lit([None, *columns]))
        ).withColumns(
            {
                column: F.when(ablated_feature == name, baselines[name]).otherwise(
                    F.col(column)
                )
                for name, column in columns.items()
            }
        )
        employee_scores_df = (
            self._predict_encoded(ablations_df, ["employee_id", "feature"])
            .groupBy("employee_id")
            .agg(
                F.sort_array(
                    F.collect_list(
                        F.struct(ablated_feature.isNotNull(), "probability", "feature")
                    )
                ).alias("scores")
            )
        )
        original_score = F.col("scores")[0].probability
        display_names = F.create_map(
            *(F.lit(text) for name in columns for text in (name, display_name(name)))
        )
        contribution = round_half_even(original_score - F.col("col.probability"), 4)
        return employee_scores_df.select(
            "*", F.posexplode(F.slice("scores", 2, count))
        ).select(
            "employee_id",
            round_half_even(original_score, 4).alias("risk_score"),
            (F.col("pos") + 1).alias("factor_rank"),
            "col.feature",
            display_names[F.col("col.feature")].alias("display_name"),
            contribution.alias("contribution"),
            (contribution > 0).alias("raises_score"),
        )

    def _encode_and_spread(self, features: DataFrame) -> DataFrame:
        # Repartition to use every core: traversing 300 trees costs far more per row than a shuffle.
        parallelism = features.sparkSession.sparkContext.defaultParallelism
        encoded_df = self.encoder.encode(features)
        return (
            encoded_df.repartition(parallelism)
            if features.rdd.getNumPartitions() < parallelism
            else encoded_df
        )

    @cached_property
    def _scorer(self) -> Callable[..., Column]:
        scorer = forest_scorer if self.name == Forest.name else boosted_scorer
        return scorer(self.encoder.codes.sparkSession, self.classifier)

    def _predict_encoded(
        self, encoded_df: DataFrame, passthrough_cols: list[str]
    ) -> DataFrame:
        return encoded_df.select(
            *passthrough_cols,
            self._scorer(*self.encoder.columns.values()).alias("probability"),
        )


class ModelStore:
    """Versioned storage for the current model. An interrupted save leaves the previous model in use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, f"{folder}/attrition_model")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "ModelStore":
        """Create an empty model store at a temporary path in shared storage."""
        return cls(spark, new_temp_path(spark, "models"))

    def has_model(self) -> bool:
        """Return whether a model has been saved."""
        return bool(self.versions.parts())

    def save(self, model: AttritionModel) -> None:
        """Save ``model`` as the current version."""
        metadata = {
            "name": model.name,
            "auc": model.auc,
            "selection_auc": model.selection_auc,
            "features": list(model.encoder.columns),
        }
        with self.versions.writing() as path:
            files.write_text(
                self.spark, f"{path}/card.json", json.dumps(metadata, indent=2)
            )
            stages = {"encoder": model.encoder, "classifier": model.classifier}
            run_in_parallel(
                self.spark,
                {
                    name: partial(stage.save, f"{path}/{name}")
                    for name, stage in stages.items()
                },
            )
        log.info("Saved the %s model with AUC %s to %s", model.name, model.auc, path)

    def load(self) -> AttritionModel:
        """Load the current model."""
        if not self.has_model():
            raise SourceUnavailable(
                f"There is no saved model in {self.versions.path}; train one first"
            )
        (path,) = self.versions.parts()
        metadata = json.loads(files.read_text(self.spark, f"{path}/card.json"))
        classifier = load_classifier(self.spark, metadata["name"], f"{path}/classifier")
        encoder = Encoder.load(self.spark, f"{path}/encoder")
        return AttritionModel(
            metadata["name"],
            encoder,
            classifier,
            metadata["auc"],
            metadata["selection_auc"],
        )

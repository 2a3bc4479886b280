"""The attrition task: train when needed, then score, tier and export the active employees."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.functions.dates import fractional_years
from crewlens.functions.labels import HQ_STATE, RISK_TIERS, RiskThresholds, label_counts
from crewlens.ml import sampling, training
from crewlens.ml.features import LABEL, FeatureSet, with_features
from crewlens.ml.learners import Boosting, Forest, Learner
from crewlens.ml.model import AttritionModel, ModelStore
from crewlens.operators.workforce import active_scores
from crewlens.schemas import EMPLOYEE_RECORD, EXPORTS
from crewlens.sources.exports import Exports
from crewlens.sources.scratch import checkpoint, write_scratch_table
from crewlens.sources.tables import WriteResult, conform_to_schema

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelSettings:
    """Training settings for the scheduled task. Add ``Boosting()`` to ``candidates`` to evaluate it too.

    If the workforce exceeds ``max_fit_rows``, training and testing use a stratified sample of that size. Sampling
    does not affect which employees are scored.
    """

    retrain: bool = False
    candidates: tuple[Learner, ...] = (Forest(),)
    inputs: FeatureSet = FeatureSet()
    thresholds: RiskThresholds = RiskThresholds()
    max_fit_rows: int | None = None


def build_features(
    employees: DataFrame, as_of: date, hq_state: str = HQ_STATE
) -> DataFrame:
    """Materialize every employee's label and features, and log the row count and attrition rate."""
    features = with_features(
        employees.select(EMPLOYEE_RECORD.names), as_of, hq_state=hq_state
    )
    features, metrics = write_scratch_table(
        features, F.avg(LABEL).alias("attrition_rate")
    )
    log.info("Attrition features: %s", metrics)
    return features


def select_and_save_model(
    employees: DataFrame,
    models: ModelStore,
    exports: Exports,
    as_of: date,
    candidates: Sequence[Learner] = (Forest(), Boosting()),
    feature_set: FeatureSet = FeatureSet(),
    max_fit_rows: int | None = None,
) -> training.ModelSelection:
    """Evaluate the candidates, save the best model, and export each candidate's per-class metrics as ``model_reports``.

    If ``max_fit_rows`` is set, model selection runs on a stratified sample of that size.
    """
    selection = training.select_model(
        _sample_training_data(build_features(employees, as_of), max_fit_rows),
        candidates,
        feature_set,
    )
    models.save(selection.model)
    exports.write("model_reports", selection.reports)
    return selection


def load_or_train_model(
    features: DataFrame, models: ModelStore, settings: ModelSettings = ModelSettings()
) -> AttritionModel:
    """Load the model from storage, first training and saving one if none exists or retraining is requested."""
    if settings.retrain or not models.has_model():
        models.save(
            training.train(
                _sample_training_data(features, settings.max_fit_rows),
                settings.candidates,
                settings.inputs,
            )
        )
    return models.load()


def score_workforce(
    employees: DataFrame,
    models: ModelStore,
    as_of: date,
    settings: ModelSettings = ModelSettings(),
    hq_state: str = HQ_STATE,
) -> DataFrame:
    """Score the active employees with the model from :func:`load_or_train_model`."""
    features = build_features(employees, as_of, hq_state)
    return _score_features(
        load_or_train_model(features, models, settings), features, settings.thresholds
    )


def rescore(
    employees: DataFrame,
    models: ModelStore,
    as_of: date,
    thresholds: RiskThresholds = RiskThresholds(),
    hq_state: str = HQ_STATE,
) -> DataFrame:
    """Score the active employees with the saved model, without training. Raise an error if no model exists."""
    return _score_features(
        models.load(), with_features(employees, as_of, hq_state=hq_state), thresholds
    )


def compare_scores(scores: DataFrame, previous_scores: DataFrame) -> DataFrame:
    """Join each employee's current score to their previous score, if any."""
    baseline = previous_scores.select(
        "employee_id", F.col("risk_score").alias("previous_risk_score")
    )
    return scores.join(baseline, "employee_id", "left").select(
        "employee_id",
        F.col("previous_risk_score").isNull().alias("newly_scored"),
        "previous_risk_score",
        "risk_score",
        "risk_label",
        "model_version",
    )


def export_risk(scores: DataFrame, exports: Exports) -> WriteResult:
    """Write ``attrition_risk`` sorted by descending score, reporting the count per tier."""
    order = [F.desc("risk_score"), "employee_id"]
    return exports.write(
        "attrition_risk", scores, *label_counts("risk_label", RISK_TIERS), order=order
    )


def export_stored_risk(
    risk: DataFrame, employees: DataFrame, exports: Exports, as_of: date
) -> WriteResult:
    """Write ``attrition_risk`` from the stored scores of active employees, without running a model."""
    derived_columns = {
        "age": fractional_years(F.col("birthdate"), F.lit(as_of)),
        "length_of_hire": fractional_years(F.col("hiredate"), F.lit(as_of)),
    }
    return export_risk(
        conform_to_schema(
            active_scores(risk, employees).withColumns(derived_columns),
            EXPORTS["attrition_risk"],
        ),
        exports,
    )


def _sample_training_data(features: DataFrame, max_fit_rows: int | None) -> DataFrame:
    return (
        sampling.stratified_sample(features, max_fit_rows) if max_fit_rows else features
    )


def _score_features(
    model: AttritionModel, features: DataFrame, thresholds: RiskThresholds
) -> DataFrame:
    # Checkpoint to avoid running inference twice, because the downstream sort samples its input.
    return checkpoint(
        model.score(features, thresholds).select(EXPORTS["attrition_risk"].names)
    )

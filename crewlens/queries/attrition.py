"""Attrition queries: feature engineering, model training, evaluation and scoring."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.labels import location
from crewlens.ml import sampling, training
from crewlens.ml.drift import feature_drift
from crewlens.ml.encoding import Encoder
from crewlens.ml.features import LABEL, FeatureSet, attrition_label, with_features
from crewlens.ml.learners import Boosting, Forest
from crewlens.ml.model import AttritionModel, ModelStore
from crewlens.operators import integrity
from crewlens.operators.neighbours import nearest_neighbours
from crewlens.plans import attrition
from crewlens.queries.snapshot import Snapshot
from crewlens.session import run_in_parallel
from crewlens.sources.exports import Exports
from crewlens.sources.scratch import checkpoint, new_temp_path
from crewlens.sources.tables import Store

log = logging.getLogger(__name__)

APPROXIMATE_REACH = 0.5


def attrition_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and model features for each employee."""
    return _load_features(spark, data_dir).select(
        "employee_id", LABEL, *FeatureSet().names, "age_group"
    )


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split employees into training and test sets, holding out exactly the same fraction of each class."""
    return sampling.with_holdout_split(
        Snapshot(spark, data_dir).employees.select("employee_id", attrition_label())
    )


def attrition_feature_matrix(
    spark: SparkSession, data_dir: str, encoder_dir: str | None = None
) -> DataFrame:
    """Fit the encoder on all employees, save it, and return the imputed, standardised and encoded features."""
    features = _load_features(spark, data_dir)
    encoder = Encoder.fit(features)
    encoder_dir = encoder_dir or new_temp_path(spark, "encoder")
    encoder.save(encoder_dir)
    log.info("Saved the fitted preprocessing to %s", encoder_dir)
    return encoder.encode(features).select(
        "employee_id", LABEL, *encoder.columns.values()
    )


def encode_uploaded_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode uploaded categories with an encoder fitted on the stored employees; unseen values map to -1."""
    data = Snapshot(spark, data_dir)
    encoder = Encoder.fit(
        data.employees.withColumn("location", location()), FeatureSet(numeric=())
    )
    records = integrity.parse_employee_records(
        data.read("employee_uploads")
    ).withColumn("location", location())
    return encoder.encode(records).select("row_id", *encoder.columns.values())


def leaver_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each leaver's five exact nearest neighbours among the other leavers."""
    return _find_leaver_neighbours(spark, data_dir, reach=1.0)


def approx_leaver_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each leaver's five nearest neighbours among leavers, trading a little recall for less shuffling."""
    return _find_leaver_neighbours(spark, data_dir, APPROXIMATE_REACH)


def oversample_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a class-balanced training table and return its synthetic rows."""
    is_original = F.col("synthetic_no").isNull()
    class_filters = {"stayers": F.col(LABEL) == 0, "leavers": F.col(LABEL) == 1}
    counts_before = [
        F.count_if(is_original & in_class).alias(f"{name}_before")
        for name, in_class in class_filters.items()
    ]
    counts_after = [
        F.count_if(in_class).alias(f"{name}_after")
        for name, in_class in class_filters.items()
    ]
    table = Store.scratch(spark).table("balanced_training_set")
    write_result = table.replace(
        sampling.balance_classes(checkpoint(_build_feature_vectors(spark, data_dir))),
        *counts_before,
        *counts_after,
    )
    return write_result.rows.filter(~is_original).select(
        "synthetic_no", LABEL, "base_id", "neighbour_id", "weight", "features"
    )


def train_attrition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forest and gradient boosting on the holdout set, then refit and save the better model."""
    data = Snapshot(spark, data_dir)
    selection = attrition.select_and_save_model(
        data.employees, ModelStore.scratch(spark), Exports.scratch(spark), data.as_of
    )
    return selection.comparison


def attrition_risk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full attrition task: train and save a model, then export active employees' risk scores and tiers."""
    data = Snapshot(spark, data_dir)
    scores = attrition.score_workforce(
        data.employees, ModelStore.scratch(spark), data.as_of
    )
    return attrition.export_risk(scores, Exports.scratch(spark)).rows


def rescore_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores from the same saved model before and after upserting the uploaded employees."""
    data = Snapshot(spark, data_dir)
    model_store = ModelStore.scratch(spark)
    score_baseline = partial(
        attrition.score_workforce, data.employees, model_store, data.as_of
    )
    results = run_in_parallel(
        spark, {"scores": score_baseline, "merged": lambda: data.upserted_employees}
    )
    return attrition.compare_scores(
        attrition.rescore(results["merged"], model_store, data.as_of), results["scores"]
    )


def attrition_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift from the training data after applying pending uploads, to help decide when to retrain."""
    data = Snapshot(spark, data_dir)
    return feature_drift(
        *(
            with_features(df, data.as_of)
            for df in (data.employees, data.upserted_employees)
        )
    )


def forest_attrition_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest predictions for the training and test sets."""
    return training.holdout_predictions(_load_features(spark, data_dir), Forest())


def boosted_attrition_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gradient boosting predictions for the training and test sets."""
    return training.holdout_predictions(_load_features(spark, data_dir), Boosting())


def attrition_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by random forest importance and flag the top three."""
    return _fit_on_training_split(_load_features(spark, data_dir)).importance_table()


def cross_validated_attrition_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's out-of-fold random forest score from stratified five-fold cross-validation."""
    return training.cross_validate(_load_features(spark, data_dir))


def leak_free_attrition_forecast(
    spark: SparkSession, data_dir: str, inputs: FeatureSet = FeatureSet()
) -> DataFrame:
    """Backtest a random forest on the past year's exits, training on the year before with point-in-time features."""
    data = Snapshot(spark, data_dir)
    return training.backtest(
        data.employees,
        _subtract_years(data.as_of, 2),
        _subtract_years(data.as_of, 1),
        inputs=inputs,
    )


def individual_risk_factors(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the three features that most increase each active employee's risk score, with their contributions.

    Uses the model in ``model_dir``, which produces the exported scores. A model is trained only if none is saved there.
    """
    features = _load_features(spark, data_dir)
    model_store = (
        ModelStore(spark, model_dir) if model_dir else ModelStore.scratch(spark)
    )
    return attrition.load_or_train_model(features, model_store).explain(features)


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Snapshot(spark, data_dir)
    return attrition.build_features(data.employees, data.as_of)


def _fit_on_training_split(features: DataFrame) -> AttritionModel:
    return training.fit(training.holdout(features).filter(F.col("split") == "train"))


def _build_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _load_features(spark, data_dir)
    return Encoder.fit(features).as_points(features, "employee_id", LABEL)


def _find_leaver_neighbours(
    spark: SparkSession, data_dir: str, reach: float
) -> DataFrame:
    leavers = _build_feature_vectors(spark, data_dir).filter(F.col(LABEL) == 1)
    return nearest_neighbours(leavers, "employee_id", reach=reach).withColumnRenamed(
        "neighbour", "neighbour_id"
    )


def _subtract_years(day: date, years: int) -> date:
    is_leap_day = (day.month, day.day) == (2, 29)
    return day.replace(year=day.year - years, day=28 if is_leap_day else day.day)

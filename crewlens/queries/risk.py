"""Queries for stored attrition risk scores and model evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.ml import metrics
from crewlens.queries.snapshot import Snapshot
from crewlens.reports import risk


def risk_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active employee count and display colour for each risk tier."""
    return risk.tier_distribution(Snapshot(spark, data_dir).active_scores)


def riskiest_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight departments by mean risk score of active employees."""
    return risk.get_highest_risk_departments(Snapshot(spark, data_dir).active_scores)


def top_risk_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 active employees with the highest risk scores."""
    return risk.get_highest_risk_employees(Snapshot(spark, data_dir).active_scores)


def high_risk_watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all active employees labelled high risk."""
    return risk.build_watch_list(Snapshot(spark, data_dir).active_scores)


def top_risk_factor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active employees by their top risk factor."""
    return risk.count_top_risk_factors(Snapshot(spark, data_dir).active_scores)


def risk_tier_reassignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored risk labels that would change under the current thresholds."""
    return risk.count_tier_reassignments(Snapshot(spark, data_dir).risk)


def stored_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC against actual attrition for each model version and flag the best model."""
    return metrics.mark_best_model(
        metrics.roc_auc(_load_outcomes(spark, data_dir), "model_version"),
        "model_version",
    )


def stored_score_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support against actual attrition for each model version."""
    return metrics.classification_report(
        _load_outcomes(spark, data_dir), "model_version"
    )


def risk_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model version at every score threshold, for tuning the risk tiers."""
    return metrics.threshold_sweep(_load_outcomes(spark, data_dir), "model_version")


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    return metrics.stored_outcomes(snapshot.risk, snapshot.employees)

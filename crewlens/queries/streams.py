"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.ml import training
from crewlens.ml.model import ModelStore
from crewlens.plans.attrition import build_features
from crewlens.queries.snapshot import Snapshot
from crewlens.sources.scratch import new_temp_path
from crewlens.sources.tables import Store
from crewlens.streaming.batches import Feed
from crewlens.streaming.employees import (
    LiveEmployees,
    LiveHeadcount,
    alert_below_market,
    score_uploads,
)
from crewlens.streaming.reviews import (
    LiveDepartmentScores,
    LiveReviewSummary,
    ReviewIngest,
)
from crewlens.streaming.wages import LiveWageBands


def stream_employee_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed employee uploads and return the resulting employees table."""
    snapshot = Snapshot(spark, data_dir)
    job = LiveEmployees(Store.scratch(spark))
    job.follow(
        _create_feed(snapshot, "employee_uploads"), snapshot.employees
    ).awaitTermination()
    return job.employees()


def stream_department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update headcount and payroll per department from streamed hires, transfers, raises and terminations."""
    snapshot = Snapshot(spark, data_dir)
    job = LiveHeadcount(Store.scratch(spark))
    job.follow(
        _create_feed(snapshot, "employee_uploads"), snapshot.employees
    ).awaitTermination()
    return job.departments()


def stream_below_market_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming record in which an active employee's salary is below market."""
    snapshot = Snapshot(spark, data_dir)
    alerts_table = Store.scratch(spark).table("below_market_alerts")
    alert_below_market(
        _create_feed(snapshot, "employee_uploads"), snapshot.bands, alerts_table
    ).awaitTermination()
    return alerts_table.read()


def stream_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the stored employees, then score incoming records with it as they arrive."""
    snapshot = Snapshot(spark, data_dir)
    model_store = ModelStore.scratch(spark)
    model_store.save(training.train(build_features(snapshot.employees, snapshot.as_of)))
    scores_table = Store.scratch(spark).table("upload_risk_scores")
    score_uploads(
        _create_feed(snapshot, "employee_uploads"),
        snapshot.employees,
        model_store,
        scores_table,
        snapshot.as_of,
    ).awaitTermination()
    return scores_table.read()


def stream_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw ratings stream and return the parseable, deduplicated reviews of known employees."""
    snapshot = Snapshot(spark, data_dir)
    job = ReviewIngest(Store.scratch(spark))
    job.follow(
        _create_feed(snapshot, "review_uploads"), snapshot.employees
    ).awaitTermination()
    return job.reviews()


def stream_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each employee's review status from streamed reviews, including backdated ones."""
    snapshot = Snapshot(spark, data_dir)
    job = LiveReviewSummary(Store.scratch(spark))
    job.follow(
        _create_feed(snapshot, "performance_ratings"), snapshot.employees
    ).awaitTermination()
    return job.summary()


def stream_yearly_department_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the mean score and late review count per department and year from streamed reviews."""
    snapshot = Snapshot(spark, data_dir)
    job = LiveDepartmentScores(Store.scratch(spark))
    job.follow(
        _create_feed(snapshot, "performance_ratings"), snapshot.employees
    ).awaitTermination()
    return job.scores()


def stream_wage_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the market pay band for each mapped job title from streamed wage API responses."""
    snapshot = Snapshot(spark, data_dir)
    job = LiveWageBands(Store.scratch(spark))
    job.follow(
        _create_feed(snapshot, "wage_responses"), snapshot.read("title_series")
    ).awaitTermination()
    return job.bands()


def _create_feed(snapshot: Snapshot, table_name: str) -> Feed:
    return Feed.of_table(
        snapshot.store, table_name, new_temp_path(snapshot.store.spark, "progress")
    )

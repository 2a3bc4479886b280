"""Workforce queries: live and wide views, headcount, retention and reporting hierarchy."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.operators import workforce
from crewlens.plans import live
from crewlens.queries.snapshot import Snapshot
from crewlens.reports import headcount, retention
from crewlens.sources.exports import Exports


def live_workforce_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every employee with status, location, age, tenure, stored risk score and gap to the stored benchmarks."""
    snapshot = Snapshot(spark, data_dir)
    return live.export_live(snapshot.store, Exports.scratch(spark), snapshot.as_of).rows


def employee_wide_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalised BI table by joining the live view to risk, pay and performance data."""
    snapshot = Snapshot(spark, data_dir)
    live_view = live.stored_live_view(snapshot.store, snapshot.as_of)
    return workforce.build_wide_view(
        live_view, snapshot.active_scores, snapshot.comparison, snapshot.standing
    )


def largest_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight departments by headcount."""
    return headcount.largest_departments(Snapshot(spark, data_dir).employees)


def gender_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount by gender, ranked in descending order."""
    return headcount.gender_mix(Snapshot(spark, data_dir).employees)


def attrition_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attrition rate overall and by department, location, age group, gender and education level."""
    snapshot = Snapshot(spark, data_dir)
    return headcount.attrition_by_segment(snapshot.employees, snapshot.as_of)


def monthly_headcount_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct hires, exits and headcount per department for each past month from hire and termination dates."""
    snapshot = Snapshot(spark, data_dir)
    return headcount.monthly_headcount(snapshot.employees, snapshot.as_of)


def hire_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each hire-year cohort at each work anniversary."""
    snapshot = Snapshot(spark, data_dir)
    return headcount.cohort_retention(snapshot.employees, snapshot.as_of)


def reviewer_org_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and high-risk count under each employee, using reporting lines inferred from reviews."""
    snapshot = Snapshot(spark, data_dir)
    reporting_lines = workforce.infer_supervisors(
        snapshot.read("performance_ratings"), snapshot.employees
    )
    return workforce.org_rollup(snapshot.employees, reporting_lines, snapshot.risk)


def retention_priority_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active top performers who are paid below market or have high attrition risk."""
    snapshot = Snapshot(spark, data_dir)
    return retention.build_retention_priority_list(
        snapshot.placed, snapshot.standing, snapshot.risk
    )


def department_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headcount, risk, pay and performance metrics by department and location."""
    snapshot = Snapshot(spark, data_dir)
    return retention.build_department_scorecard(
        snapshot.placed, snapshot.standing, snapshot.risk
    )


def attrition_by_pay_and_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attrition rate by pay band and review trend, to assess whether either drives attrition."""
    snapshot = Snapshot(spark, data_dir)
    return retention.attrition_by_pay_and_trend(snapshot.placed, snapshot.standing)

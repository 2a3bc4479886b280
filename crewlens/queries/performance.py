"""Queries for performance review scores, trends and streaks."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.operators import reviews
from crewlens.operators.ratings import prepare_uploaded_reviews
from crewlens.operators.skew import salted_join
from crewlens.plans import performance
from crewlens.queries.snapshot import Snapshot
from crewlens.reports import performance as reports
from crewlens.sources.exports import Exports
from crewlens.sources.scratch import checkpoint

HEATMAP_YEARS = 11

_STATUS_COLUMNS = (
    "trend_slope",
    "trend_direction",
    "high_performer_streak",
    "at_risk_flag",
)


def performance_trends_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each stored review with employee details, its score and the change from the previous review."""
    data = Snapshot(spark, data_dir)
    trends = checkpoint(reviews.review_trends(data.reviews, data.employees))
    performance.export_trends(trends, Exports.scratch(spark))
    return trends


def performance_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each reviewed employee's latest and mean score, trend, streak and at-risk flag."""
    return performance.export_summary(
        Snapshot(spark, data_dir).summary, Exports.scratch(spark)
    ).rows


def performance_trends_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten rows of the trends export."""
    data = Snapshot(spark, data_dir)
    return reviews.preview_trends(data.reviews, data.employees)


def performance_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's trend, streak and at-risk flag as of each review."""
    data = Snapshot(spark, data_dir)
    history = reviews.status_history(data.reviews, data.employees)
    return history.select(
        "review_id",
        "employee_id",
        "review_date",
        "review_number",
        "score",
        *_STATUS_COLUMNS
    )


def label_only_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise uploaded reviews per employee id from rating labels only, as if the file had no score column."""
    labelled_reviews, _ = prepare_uploaded_reviews(
        Snapshot(spark, data_dir).read("review_uploads").drop("score")
    )
    review_status = reviews.review_standing(labelled_reviews)
    return review_status.select(
        "employee_id", "latest_score", "avg_score", *_STATUS_COLUMNS, "review_count"
    )


def yearly_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the company-wide mean review score per year."""
    data = Snapshot(spark, data_dir)
    return reports.yearly_scores(
        salted_join(data.reviews, data.employees, ["employee_id"], "left_semi")
    )


def monthly_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count and mean score per month to show review cycles and any leniency bias between them."""
    data = Snapshot(spark, data_dir)
    return reports.monthly_scores(
        salted_join(data.reviews, data.employees, ["employee_id"], "left_semi")
    )


def employee_score_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's min, mean and max score. Unlike the summary's mean, these ignore null scores."""
    data = Snapshot(spark, data_dir)
    return reports.score_ranges(data.reviews).join(
        data.employees, "employee_id", "left_semi"
    )


def employee_year_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's mean score per year, in long format for trend lines."""
    data = Snapshot(spark, data_dir)
    return reports.employee_year_scores(data.reviews).join(
        data.employees, "employee_id", "left_semi"
    )


def employee_score_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each employee's mean score by year, covering the current year and the previous ten."""
    data = Snapshot(spark, data_dir)
    years = range(data.as_of.year - HEATMAP_YEARS + 1, data.as_of.year + 1)
    return reports.score_heatmap(data.reviews, years).join(
        data.employees, "employee_id", "left_semi"
    )


def trend_direction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count improving, declining and stable employees, with at-risk and top performer counts for each group."""
    return reports.trend_distribution(Snapshot(spark, data_dir).summary)


def declining_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20 employees with declining scores for the dashboard."""
    return reports.declining_performers(Snapshot(spark, data_dir).summary)


def high_performer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all reviewed employees by their current streak of high scores."""
    return reports.streak_ranking(Snapshot(spark, data_dir).summary)


def at_risk_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees whose last two reviews both had low scores."""
    return reports.at_risk_performers(Snapshot(spark, data_dir).summary)


def approx_reviewed_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of reviewed employees per department and year, with totals."""
    data = Snapshot(spark, data_dir)
    return reports.reviewed_headcount(data.read("performance_ratings"), data.employees)

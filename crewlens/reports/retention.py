"""Retention reports that combine pay, review and attrition risk data.

``market_gap_df`` is the output of :func:`crewlens.operators.pay.with_market_gap`, ``review_status_df`` is the output
of :func:`crewlens.operators.reviews.review_standing`, and ``risk_df`` is the stored risk table. Each has one
row per employee, so the joins between them are one-to-one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.functions import labels
from crewlens.functions.numbers import exact_mean
from crewlens.reports.performance import is_top_performer


def build_retention_priority_list(
    market_gap_df: DataFrame, review_status_df: DataFrame, risk_df: DataFrame
) -> DataFrame:
    """Return active top performers who are paid below market or labelled high risk."""
    top_performers_df = market_gap_df.filter(labels.is_active()).join(
        review_status_df.filter(is_top_performer()), "employee_id"
    )
    flagged_df = top_performers_df.join(risk_df, "employee_id", "left").select(
        "employee_id",
        "department",
        "job_title",
        "high_performer_streak",
        "salary_vs_market_pct",
        "risk_score",
        (F.col("salary_band") == "Below Market").alias("below_market"),
        F.col("risk_label").eqNullSafe("High").alias("high_risk"),
    )
    return flagged_df.filter(F.col("below_market") | F.col("high_risk"))


def build_department_scorecard(
    market_gap_df: DataFrame, review_status_df: DataFrame, risk_df: DataFrame
) -> DataFrame:
    """Return headcount per department and location, with risk, pay and review metrics for active employees."""

    def when_active(column_name: str) -> Column:
        return F.when(labels.is_active(), F.col(column_name))

    employees_df = market_gap_df.filter(F.col("department").isNotNull())
    employees_df = employees_df.join(review_status_df, "employee_id", "left").join(
        risk_df, "employee_id", "left"
    )
    return employees_df.groupBy("department", labels.location().alias("location")).agg(
        *labels.status_counts(),
        exact_mean(when_active("risk_score"), 4).alias("mean_risk_score"),
        F.count_if(when_active("risk_label") == "High").alias("high_risk"),
        exact_mean(when_active("salary_vs_market_pct"), 1).alias("mean_gap_pct"),
        F.count_if(when_active("salary_band") == "Below Market").alias("below_market"),
        exact_mean(when_active("latest_score"), 2).alias("mean_latest_score"),
        F.count_if(when_active("trend_direction") == "Declining").alias("declining"),
        F.count_if(when_active("at_risk_flag")).alias("at_risk"),
    )


def attrition_by_pay_and_trend(
    market_gap_df: DataFrame, review_status_df: DataFrame
) -> DataFrame:
    """Return the attrition rate for each combination of pay band and review trend."""
    trend = F.coalesce("trend_direction", F.lit("Unreviewed")).alias("trend_direction")
    grouped = market_gap_df.join(review_status_df, "employee_id", "left").groupBy(
        "salary_band", trend
    )
    counts_df = grouped.agg(
        F.count("*").alias("headcount"), F.count("termdate").alias("terminated")
    )
    return counts_df.withColumn(
        "attrition_rate", F.col("terminated") / F.col("headcount")
    )

"""Attrition risk reports. ``scores`` has one row per scored employee, with their name, department and job title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.functions import labels
from crewlens.functions.numbers import exact_mean, rounded_mean
from crewlens.functions.text import full_name
from crewlens.operators.ranking import top_n
from crewlens.schemas import LONG, PERSON, TEXT, schema
from crewlens.sources.scratch import create_literal_df


def tier_distribution(scores: DataFrame) -> DataFrame:
    """Return the employee count and colour per risk label. All three tiers are included even when empty."""
    zero_counts = [(tier, 0) for tier in labels.RISK_TIERS.values()]
    tiers_df = create_literal_df(
        scores.sparkSession, zero_counts, schema(risk_label=TEXT, people=LONG)
    )
    combined_df = scores.select("risk_label", F.lit(1).alias("people")).unionByName(
        tiers_df
    )
    counts_df = combined_df.groupBy("risk_label").agg(
        F.sum("people").alias("employee_count")
    )
    return counts_df.withColumn("risk_color", labels.risk_color(F.col("risk_label")))


def get_highest_risk_departments(scores: DataFrame, limit: int = 8) -> DataFrame:
    """Return the departments with the highest mean risk score, ranked by the unrounded mean."""
    score = F.col("risk_score")
    departments_df = (
        scores.filter(F.col("department").isNotNull())
        .groupBy("department")
        .agg(
            F.count("*").alias("scored"),
            exact_mean(score, 4).alias("mean"),
            rounded_mean(score, 4).alias("mean_risk_score"),
        )
    )
    return top_n(departments_df, limit, F.desc("mean"), "department").drop("mean")


def get_highest_risk_employees(scores: DataFrame, limit: int = 20) -> DataFrame:
    """Return the employees with the highest attrition risk scores."""
    employees_df = scores.select(
        *PERSON.names, "risk_score", "risk_label", "top_factor_1"
    )
    return top_n(employees_df, limit, F.desc("risk_score"), "employee_id")


def build_watch_list(scores: DataFrame) -> DataFrame:
    """Return all employees labelled high risk."""
    high_risk_df = scores.filter(F.col("risk_label") == "High")
    return high_risk_df.select(
        "employee_id",
        full_name().alias("full_name"),
        "department",
        "risk_score",
        "risk_label",
    )


def count_top_risk_factors(scores: DataFrame) -> DataFrame:
    """Count employees by their top risk factor."""
    with_factor_df = scores.filter(F.col("top_factor_1").isNotNull())
    return with_factor_df.groupBy("top_factor_1").agg(
        F.count("*").alias("employee_count")
    )


def count_tier_reassignments(
    risk_df: DataFrame, thresholds: labels.RiskThresholds = labels.RiskThresholds()
) -> DataFrame:
    """Count the stored labels that would change or stay the same under ``thresholds``, per model version."""
    transitions_df = risk_df.groupBy(
        "model_version",
        F.col("risk_label").alias("stored_label"),
        labels.risk_tier(F.col("risk_score"), thresholds).alias("new_label"),
    ).agg(F.count("*").alias("employee_count"))
    return transitions_df.withColumn(
        "changed", F.col("stored_label") != F.col("new_label")
    )

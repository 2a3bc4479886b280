"""Review score reports. ``summary_df`` is the output of :func:`crewlens.operators.reviews.review_summary`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.functions import labels
from crewlens.functions.numbers import exact_mean, rounded_mean, to_minor_units
from crewlens.functions.text import full_name, yes_no
from crewlens.operators.ranking import number_rows, top_n
from crewlens.operators.skew import salted_join
from crewlens.reports.layout import aggregate_by_label

TOP_PERFORMER_STREAK = 3

# 2**14 registers: a standard error of 0.8% in at most 16 KiB per sketch.
SKETCH_LG_CONFIG_K = 14


def is_top_performer() -> Column:
    """Return whether an employee's current high-score streak meets the top performer threshold."""
    return F.col("high_performer_streak") >= TOP_PERFORMER_STREAK


def yearly_scores(reviews_df: DataFrame) -> DataFrame:
    """Return the review count and mean score per year."""
    agg_exprs = F.count("*").alias("review_count"), rounded_mean(
        F.col("score"), 2
    ).alias("avg_score")
    return reviews_df.groupBy(_review_year()).agg(*agg_exprs)


def monthly_scores(reviews_df: DataFrame) -> DataFrame:
    """Return the review count and mean score for each month with reviews."""
    agg_exprs = F.count("*").alias("review_count"), rounded_mean(
        F.col("score"), 2
    ).alias("avg_score")
    return reviews_df.groupBy(
        _review_year(), F.month("review_date").alias("review_month")
    ).agg(*agg_exprs)


def score_ranges(reviews_df: DataFrame) -> DataFrame:
    """Return the min, mean and max score per employee. Reviews with a null score are counted but not averaged."""
    return reviews_df.groupBy("employee_id").agg(
        F.count("*").alias("review_count"),
        F.count("score").alias("scored_reviews"),
        F.min("score").alias("min_score"),
        rounded_mean(F.col("score"), 2).alias("mean_score"),
        F.max("score").alias("max_score"),
    )


def employee_year_scores(reviews_df: DataFrame) -> DataFrame:
    """Return the review count and mean score per employee and review year."""
    agg_exprs = F.count("*").alias("review_count"), exact_mean(F.col("score"), 2).alias(
        "mean_score"
    )
    return reviews_df.groupBy("employee_id", _review_year()).agg(*agg_exprs)


def score_heatmap(reviews_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot each employee's mean score into one column per given year, plus ``score_other`` for all other years."""
    review_year = F.col("review_year")
    year_filters = {f"score_{year}": review_year == year for year in years} | {
        "score_other": ~review_year.isin(*years)
    }
    mean_exprs = (
        exact_mean(F.when(condition, F.col("score")), 2).alias(name)
        for name, condition in year_filters.items()
    )
    return (
        reviews_df.select("employee_id", "score", _review_year())
        .groupBy("employee_id")
        .agg(*mean_exprs)
    )


def trend_distribution(summary_df: DataFrame) -> DataFrame:
    """Count improving, declining and stable employees, with at-risk and top performer counts for each trend."""

    def build_aggregates(direction: str) -> list[Column]:
        matches_trend = F.col("trend_direction") == direction
        return [
            labels.trend_arrow(F.lit(direction)).alias("trend_arrow"),
            F.count_if(matches_trend).alias("employee_count"),
            F.count_if(matches_trend & F.col("at_risk_flag")).alias("at_risk"),
            F.count_if(matches_trend & is_top_performer()).alias("top_performers"),
        ]

    return aggregate_by_label(
        summary_df, "trend_direction", labels.TRENDS.values(), build_aggregates
    )


def declining_performers(summary_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` employees with declining scores, ordered by employee ID."""
    declining_df = summary_df.filter(F.col("trend_direction") == "Declining").select(
        "employee_id",
        "first_name",
        "last_name",
        "department",
        "latest_score",
        "avg_score",
        "trend_direction",
        "yoy_delta_latest",
        yes_no(F.col("at_risk_flag")).alias("at_risk"),
    )
    return top_n(declining_df, limit, "employee_id")


def streak_ranking(summary_df: DataFrame) -> DataFrame:
    """Rank all reviewed employees by their current high-score streak."""
    streaks_df = summary_df.select(
        "employee_id", full_name().alias("full_name"), "high_performer_streak"
    )
    return number_rows(
        streaks_df, "rank", [F.desc("high_performer_streak"), "employee_id"]
    ).rows


def at_risk_performers(summary_df: DataFrame) -> DataFrame:
    """Return employees flagged as at risk because their most recent review scores were all low."""
    return summary_df.filter("at_risk_flag").select(
        "employee_id",
        full_name().alias("full_name"),
        "department",
        "latest_score",
        "trend_direction",
    )


def reviewed_headcount(reviews_df: DataFrame, employees: DataFrame) -> DataFrame:
    """Count reviews and estimate distinct reviewed employees per department and year. Null keys mark totals.

    Totals merge the finest-grain HLL sketches, so reviews are scanned once and the cube never expands the raw rows.
    """
    joined_df = salted_join(
        reviews_df.select("employee_id", _review_year()),
        _employee_departments(employees),
        ["employee_id"],
    )
    sketch = F.hll_sketch_agg(F.xxhash64("employee_id"), SKETCH_LG_CONFIG_K)
    sketches_df = joined_df.groupBy("department", "review_year").agg(
        F.count("*").alias("reviews"), sketch.alias("people")
    )
    return sketches_df.cube("department", "review_year").agg(
        F.sum("reviews").alias("review_count"),
        F.hll_sketch_estimate(F.hll_union_agg("people")).alias("reviewed_employees"),
    )


def department_year_totals(
    reviews_df: DataFrame,
    employees: DataFrame,
    prior_totals_df: DataFrame | None = None,
) -> DataFrame:
    """Aggregate counts and score sums per department and year, adding them to ``prior_totals_df`` if given."""
    measures = {
        "review_count": F.lit(1),
        "scored": F.col("score").isNotNull().cast("int"),
        "hundredths": to_minor_units(F.col("score"), 2),
        "late_reviews": F.when(
            F.year("created_at") > F.year("review_date"), 1
        ).otherwise(0),
    }
    measures_df = reviews_df.withColumns(measures).select(
        "employee_id", _review_year(), *measures
    )
    totals_df = salted_join(
        measures_df, _employee_departments(employees), ["employee_id"]
    ).drop("employee_id")
    if prior_totals_df is not None:
        totals_df = totals_df.unionByName(prior_totals_df)
    return totals_df.groupBy("department", "review_year").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def department_year_scores(totals_df: DataFrame) -> DataFrame:
    """Return the mean score per department and year, with the count of late reviews entered after year end."""
    mean_score = F.try_divide("hundredths", F.col("scored") * 100).alias("mean_score")
    return totals_df.select(
        "department", "review_year", "review_count", mean_score, "late_reviews"
    )


def _review_year() -> Column:
    return F.year("review_date").alias("review_year")


def _employee_departments(employees: DataFrame) -> DataFrame:
    return employees.select("employee_id", "department").filter(
        F.col("department").isNotNull()
    )

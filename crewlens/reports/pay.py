"""Market pay reports. ``comparison_df`` is the output of :func:`crewlens.operators.pay.compare_salaries`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.functions import labels
from crewlens.functions.numbers import (
    exact_mean,
    money_total,
    rounded_mean,
    ratio_or_zero,
)
from crewlens.functions.text import dollars, full_name, loose_title, signed_percent
from crewlens.operators.pay import BAND_SOURCES
from crewlens.operators.ranking import number_rows, top_n
from crewlens.operators.skew import salted_join
from crewlens.reports.layout import aggregate_by_label
from crewlens.schemas import MONEY_TOTAL

GAP_COLUMN = "salary_vs_market_pct"


def benchmark_coverage(titles_df: DataFrame) -> DataFrame:
    """Count titles and employees per benchmark source, from :func:`crewlens.operators.pay.resolve_title_bands`."""

    def build_aggregates(source: str) -> list[Column]:
        matches_source = F.coalesce("source", F.lit("none")) == source
        employee_count = F.zeroifnull(F.sum(F.when(matches_source, F.col("headcount"))))
        return [
            F.count_if(matches_source & F.col("job_title").isNotNull()).alias(
                "title_count"
            ),
            employee_count.alias("employee_count"),
            ratio_or_zero(employee_count, F.sum("headcount")).alias("employee_share"),
        ]

    return aggregate_by_label(
        titles_df, "source", [*BAND_SOURCES, "none"], build_aggregates
    )


def find_title_variants(titles_df: DataFrame) -> DataFrame:
    """Find job titles that differ only in case or surrounding whitespace, with their most common spelling.

    ``bands_met`` is the number of rows per employee in the salary comparison: one for each spelling that has a band.
    """
    keyed_df = titles_df.filter(F.col("job_title").isNotNull()).withColumn(
        "title_key", loose_title(F.col("job_title"))
    )
    variants_df = keyed_df.groupBy("title_key").agg(
        F.count("*").alias("spellings"),
        F.min_by("job_title", F.struct(-F.col("headcount"), "job_title")).alias(
            "usual_spelling"
        ),
        F.count("source").alias("bands_met"),
    )
    return salted_join(
        keyed_df, variants_df.filter(F.col("spellings") > 1), ["title_key"]
    ).select("job_title", "usual_spelling", "headcount", "source", "bands_met")


def band_summary(comparison_df: DataFrame) -> DataFrame:
    """Return the row count and mean market gap per pay band, plus an ``All`` total row."""

    def build_aggregates(band: str) -> list[Column]:
        in_band = F.lit(True) if band == "All" else F.col("salary_band") == band
        return [
            F.count_if(in_band).alias("row_count"),
            exact_mean(F.when(in_band, F.col(GAP_COLUMN)), 1).alias("mean_gap_pct"),
        ]

    return aggregate_by_label(
        comparison_df,
        "salary_band",
        [*labels.PAY_BANDS.values(), "All"],
        build_aggregates,
    )


def most_underpaid_roles(comparison_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the job titles with the lowest mean market gap, ranked by the unrounded mean."""
    mean_exprs = exact_mean(F.col(GAP_COLUMN), 1).alias("mean"), rounded_mean(
        F.col(GAP_COLUMN), 1
    ).alias("mean_gap_pct")
    roles_df = (
        comparison_df.filter(F.col("job_title").isNotNull())
        .groupBy("job_title")
        .agg(*mean_exprs)
    )
    return top_n(roles_df, limit, F.asc_nulls_last("mean"), "job_title").drop("mean")


def most_underpaid_employees(comparison_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the employees paid furthest below market, with amounts formatted for display."""
    employees_df = comparison_df.select(
        "employee_id",
        "first_name",
        "last_name",
        "job_title",
        "salary",
        "benchmark_mid",
        GAP_COLUMN,
        "salary_band",
    )
    underpaid_df = top_n(
        employees_df,
        limit,
        *map(F.asc_nulls_last, (GAP_COLUMN, "employee_id", "benchmark_mid")),
    )
    return underpaid_df.withColumns(
        {
            "salary_text": dollars(F.col("salary")),
            "mid_text": dollars(F.col("benchmark_mid")),
            "gap_text": signed_percent(F.col(GAP_COLUMN)),
        }
    )


def pay_by_role(comparison_df: DataFrame) -> DataFrame:
    """Return the mean salary and mean market midpoint per job title."""
    mean_exprs = (
        exact_mean(F.col(name), 2).alias(f"mean_{name}")
        for name in ("salary", "benchmark_mid")
    )
    with_title_df = comparison_df.filter(F.col("job_title").isNotNull())
    return with_title_df.groupBy("job_title").agg(
        F.count("*").alias("row_count"), *mean_exprs
    )


def department_band_counts(comparison_df: DataFrame) -> DataFrame:
    """Return a crosstab of row counts by department and pay band."""
    with_department_df = comparison_df.filter(F.col("department").isNotNull())
    return with_department_df.groupBy("department").agg(
        *labels.label_counts("salary_band", labels.PAY_BANDS)
    )


def market_ranking(comparison_df: DataFrame) -> DataFrame:
    """Rank all employees by market gap in ascending order, with null gaps last."""
    employees_df = comparison_df.select(
        "employee_id", full_name().alias("full_name"), GAP_COLUMN
    )
    ranked_df = number_rows(
        employees_df, "rank", [F.asc_nulls_last(GAP_COLUMN), "employee_id"]
    ).rows
    return ranked_df.select(
        "rank",
        *employees_df.columns,
        labels.market_class(F.col(GAP_COLUMN)).alias("market_class"),
    )


def adjustment_cost(market_gap_df: DataFrame) -> DataFrame:
    """Compute the cost per department of raising active below-market employees to the market midpoint.

    ``market_gap_df`` comes from :func:`crewlens.operators.pay.with_market_gap`. Employees with a null department
    form their own group, so the costs sum to the company total.
    """
    is_below_market = F.col("salary_band") == "Below Market"
    shortfall = F.when(
        is_below_market, F.col("benchmark_mid").cast(MONEY_TOTAL) - F.col("salary")
    )
    return (
        market_gap_df.filter(labels.is_active())
        .groupBy("department")
        .agg(
            money_total(F.col("salary")).alias("payroll"),
            F.count_if(is_below_market).alias("below_market"),
            money_total(shortfall).alias("cost_to_mid"),
        )
    )

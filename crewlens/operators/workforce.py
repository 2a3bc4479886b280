"""Employee-level views: the live view, the wide view for BI tools, and the reporting hierarchy."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.functions import labels
from crewlens.functions.dates import completed_years, employment_end_date
from crewlens.functions.numbers import market_gap_pct
from crewlens.functions.text import full_name
from crewlens.operators.hierarchy import aggregate_hierarchy
from crewlens.operators.pay import join_stored_benchmarks
from crewlens.operators.ranking import get_latest_per_key
from crewlens.operators.skew import salted_join
from crewlens.schemas import (
    BAND,
    EXPORTS,
    MONEY,
    PROBABILITY,
    REVIEW_SUMMARY,
    TEXT,
    TOP_FACTORS,
)


def build_live_view(
    employees: DataFrame,
    risk: DataFrame,
    benchmarks: DataFrame,
    as_of: date,
    hq_state: str = labels.HQ_STATE,
) -> DataFrame:
    """Enrich every employee with status, location, age, tenure, risk score and salary gap to market.

    An employee appears once per matching stored benchmark. Unscored employees default to 0 and ``N/A``.
    """
    scores = risk.select("employee_id", "risk_score", "risk_label", *TOP_FACTORS.names)
    derived_columns = {
        "full_name": full_name(),
        "status": labels.status(),
        "location": labels.location(hq_state),
        "age": completed_years(F.col("birthdate"), F.lit(as_of)),
        "length_of_hire": completed_years(
            F.col("hiredate"), employment_end_date(as_of)
        ),
        "attrition_risk_score": F.zeroifnull("risk_score").cast(PROBABILITY),
        "attrition_risk_label": F.coalesce("risk_label", F.lit("N/A")),
        "market_salary_mid": F.col("benchmark_mid"),
        "salary_vs_market_pct": market_gap_pct(
            F.col("salary"), F.col("benchmark_mid"), ties_to_even=False
        ),
    }
    joined = join_stored_benchmarks(
        employees.join(scores, "employee_id", "left"), benchmarks, "benchmark_mid"
    )
    return joined.withColumns(derived_columns).select(EXPORTS["hr_live_export"].names)


def to_national_benchmarks(bands: DataFrame) -> DataFrame:
    """Convert new bands to the stored benchmark format, valid in every state. Amounts that overflow become null."""
    amounts = {name: F.col(name).try_cast(MONEY) for name in BAND.names}
    return bands.withColumns({**amounts, "state": F.lit(None).cast(TEXT)})


def active_scores(risk: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the stored risk scores of active employees, joined to their employee columns."""
    return risk.join(employees.filter(labels.is_active()), "employee_id")


def build_wide_view(
    live_view: DataFrame,
    risk: DataFrame,
    comparison: DataFrame,
    review_status: DataFrame,
) -> DataFrame:
    """Join risk, salary comparison and review status to the live view, and add display columns for BI tools."""
    gap = F.col("salary_vs_market_pct").alias("comparison_gap_pct")
    joined = (
        live_view.join(
            risk.select("employee_id", "risk_score", "risk_label", "model_version"),
            "employee_id",
            "left",
        )
        .join(
            comparison.select("employee_id", *BAND.names, gap, "salary_band", "source"),
            "employee_id",
            "left",
        )
        .join(
            review_status.select("employee_id", *REVIEW_SUMMARY.names),
            "employee_id",
            "left",
        )
    )
    return joined.withColumns(
        {
            "risk_color": labels.risk_color(F.col("risk_label")),
            "market_class": labels.market_class(F.col("comparison_gap_pct")),
            "trend_arrow": labels.trend_arrow(F.col("trend_direction")),
        }
    )


def infer_supervisors(ratings: DataFrame, employees: DataFrame) -> DataFrame:
    """Infer ``supervisor_id`` from each employee's latest reviewer, ignoring self-reviews and non-employees."""
    reviews = ratings.select(
        "employee_id", F.col("reviewer").alias("supervisor_id"), "review_date", "id"
    )
    non_self_reviews = reviews.filter(F.col("supervisor_id") != F.col("employee_id"))
    employee_ids = employees.select(F.col("employee_id").alias("supervisor_id"))
    valid_reviews = salted_join(
        non_self_reviews, employee_ids, ["supervisor_id"], "left_semi"
    )
    return get_latest_per_key(
        valid_reviews, ["employee_id"], "review_date", "id"
    ).select("employee_id", "supervisor_id")


def org_rollup(
    employees: DataFrame, reporting_lines: DataFrame, risk: DataFrame
) -> DataFrame:
    """Count each employee's ancestors in the hierarchy, and roll up headcount and high-risk counts at any depth."""
    nodes = employees.join(reporting_lines, "employee_id", "left").join(
        risk, "employee_id", "left"
    )
    count_conditions = {
        "org_size": F.lit(True),
        "org_active": labels.is_active(),
        "org_high_risk": labels.is_active() & F.col("risk_label").eqNullSafe("High"),
    }
    nodes = nodes.select(
        F.col("employee_id").alias("node"),
        F.col("supervisor_id").alias("parent"),
        *(
            condition.cast("long").alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    rolled_up = aggregate_hierarchy(nodes, list(count_conditions))
    return rolled_up.toDF(
        "employee_id",
        "supervisor_id",
        "people_above",
        "direct_reports",
        *count_conditions,
    )

"""Headcount, attrition and retention reports. Categories are grouped without normalisation; nulls are excluded."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewlens.functions import labels
from crewlens.functions.dates import completed_years, fractional_years
from crewlens.operators.ranking import number_rows, top_n


def headcount_by(employees: DataFrame, column: str) -> DataFrame:
    """Count employees, including terminated ones, for each non-null value of ``column``."""
    return (
        employees.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("headcount"))
    )


def largest_departments(employees: DataFrame, limit: int = 8) -> DataFrame:
    """Return the top ``limit`` departments by headcount."""
    return top_n(
        headcount_by(employees, "department"), limit, F.desc("headcount"), "department"
    )


def gender_mix(employees: DataFrame) -> DataFrame:
    """Return headcount by gender, ranked in descending order."""
    ranked = number_rows(
        headcount_by(employees, "gender"), "rank", [F.desc("headcount"), "gender"]
    )
    return ranked.rows.withColumn("rank", F.col("rank").cast("int"))


def attrition_by_segment(employees: DataFrame, as_of: date) -> DataFrame:
    """Compute the attrition rate overall and by department, location, age group, gender and education in one pass."""
    dimensions = {
        "all": F.lit("all"),
        "department": F.col("department"),
        "location": labels.location(),
        "age_group": labels.age_group(F.col("age")),
        "gender": F.col("gender"),
        "education_level": F.col("education_level"),
    }
    with_age = employees.withColumn(
        "age", fractional_years(F.col("birthdate"), F.lit(as_of))
    )
    segments = with_age.withColumns(dimensions).unpivot(
        "termdate", list(dimensions), "dimension", "segment"
    )
    counts = (
        segments.filter(F.col("segment").isNotNull())
        .groupBy("dimension", "segment")
        .agg(*labels.status_counts())
    )
    return counts.withColumn(
        "attrition_rate", F.col("terminated") / (F.col("active") + F.col("terminated"))
    )


def monthly_headcount(employees: DataFrame, as_of: date) -> DataFrame:
    """Compute hires, exits and month-end headcount per department for every month that ended before ``as_of``.

    Termination dates before the hire date are clamped to the hire date. Events are pre-aggregated by month, so
    each window partition of the running total has at most one row per month, regardless of department size.
    """
    current_month = F.lit(as_of.replace(day=1))
    exit_date = F.when(~labels.is_active(), F.greatest("hiredate", "termdate"))
    event_dates = employees.select(
        "department", F.col("hiredate").alias("hires"), exit_date.alias("exits")
    )
    events = event_dates.unpivot("department", ["hires", "exits"], "kind", "day")
    monthly_counts = (
        events.filter(F.col("department").isNotNull() & (F.col("day") < current_month))
        .groupBy("department", F.trunc("day", "month").alias("month"))
        .agg(
            *(
                F.count_if(F.col("kind") == event_type).alias(event_type)
                for event_type in ("hires", "exits")
            )
        )
    )
    department_window = Window.partitionBy("department").orderBy("month")
    intervals = monthly_counts.withColumns(
        {
            "headcount": F.sum(F.col("hires") - F.col("exits")).over(department_window),
            "months": F.months_between(
                F.coalesce(F.lead("month").over(department_window), current_month),
                "month",
            ).cast("int"),
        }
    )
    return intervals.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.col("months") - 1))
    ).select(
        "department",
        F.add_months("month", "later").alias("month_start"),
        *(
            F.when(F.col("later") == 0, F.col(event_type))
            .otherwise(0)
            .alias(event_type)
            for event_type in ("hires", "exits")
        ),
        "headcount",
    )


def cohort_retention(employees: DataFrame, as_of: date) -> DataFrame:
    """Compute retention by hire year and anniversary, among employees whose anniversary is on or before ``as_of``."""
    hire_date = F.col("hiredate")
    tenure_counts = employees.groupBy(
        F.year(hire_date).alias("year_hired"),
        completed_years(hire_date, F.lit(as_of)).alias("possible"),
        completed_years(hire_date, F.least("termdate", F.lit(as_of))).alias("reached"),
    ).count()
    anniversary = F.explode(F.sequence(F.lit(1), "possible"))
    retained_count = F.when(
        F.col("reached") >= F.col("years_after_hire"), F.col("count")
    ).otherwise(0)
    return (
        tenure_counts.filter(F.col("possible") >= 1)
        .withColumn("years_after_hire", anniversary)
        .groupBy("year_hired", "years_after_hire")
        .agg(F.sum("count").alias("eligible"), F.sum(retained_count).alias("retained"))
        .withColumn("retention_rate", F.col("retained") / F.col("eligible"))
    )

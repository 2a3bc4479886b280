"""Data quality reports for malformed roster files and implausible employee records."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.functions.dates import fractional_years
from crewlens.operators.percentiles import exact_percentiles
from crewlens.operators.skew import Lookup
from crewlens.schemas import EMPLOYEE_RECORD
from crewlens.sources.csv import extract_records, parse_header, split_fields

# Rosters may include a rating column, which is recognised even though it is not persisted.
KNOWN_HEADERS = [*EMPLOYEE_RECORD.names, "performance_rating"]

IMPLAUSIBLE_AGE = 120
IMPLAUSIBLE_PAY_FACTOR = 5
MIN_SALARIES_PER_TITLE = 3


def summarize_roster_errors(rosters_df: DataFrame) -> DataFrame:
    """Report each file's record count, field count mismatches, and missing, unknown and duplicate headers."""
    files_df = rosters_df.select(
        "file_name", extract_records(F.col("content")).alias("records")
    )
    data_records = F.slice("records", 2, F.size("records"))
    files_df = files_df.select(
        "file_name",
        F.sort_array(F.coalesce(parse_header(F.get("records", 0)), F.array())).alias(
            "names"
        ),
        F.transform(data_records, lambda record: F.size(split_fields(record))).alias(
            "widths"
        ),
    )
    headers = F.col("names")
    header_count = F.size("names")

    def count_records(field_counts: Column) -> Column:
        return F.size(field_counts).cast("long")

    return files_df.select(
        "file_name",
        count_records(F.col("widths")).alias("record_count"),
        count_records(
            F.filter("widths", lambda field_count: field_count < header_count)
        ).alias("short_records"),
        count_records(
            F.filter("widths", lambda field_count: field_count > header_count)
        ).alias("long_records"),
        F.array_except(F.lit(sorted(EMPLOYEE_RECORD.names)), headers).alias(
            "missing_headers"
        ),
        F.array_except(headers, F.lit(KNOWN_HEADERS)).alias("unknown_headers"),
        F.array_distinct(
            F.filter(headers, lambda name, i: name == F.get(headers, i - 1))
        ).alias("repeated_headers"),
    )


def find_implausible_records(employees: DataFrame, as_of: date) -> DataFrame:
    """Return employees with implausible dates or outlier salaries, listing the failed checks in ``findings``.

    Salaries are compared with ``typical_salary``: the median positive salary for the job title, or for the whole
    company if the title has too few salaries.
    """
    salary = F.col("salary")
    percentiles = {"median": 0.5}
    salaries_df = employees.filter(salary > 0).select(
        "job_title", "salary", F.lit(True).alias("firm")
    )
    title_medians = exact_percentiles(salaries_df, "job_title", "salary", percentiles)
    title_medians = Lookup.measure(
        title_medians.filter(F.col("value_count") >= MIN_SALARIES_PER_TITLE)
    )
    overall_stats = exact_percentiles(
        salaries_df, "firm", "salary", percentiles
    ).first()
    typical_salary = F.coalesce("median", F.lit(overall_stats and overall_stats.median))

    birth_date = F.col("birthdate")
    hire_date = F.col("hiredate")
    checks = {
        "exit_before_hire": F.col("termdate") < hire_date,
        "future_birth": birth_date > as_of,
        "hired_before_birth": hire_date < birth_date,
        "salary_not_positive": salary <= 0,
        "salary_too_high": salary > typical_salary * IMPLAUSIBLE_PAY_FACTOR,
        "salary_too_low": (salary > 0)
        & (salary * IMPLAUSIBLE_PAY_FACTOR < typical_salary),
        "too_old": fractional_years(birth_date, F.lit(as_of)) >= IMPLAUSIBLE_AGE,
    }
    findings = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in sorted(checks.items()))
        )
    )
    checked_df = title_medians.join(employees, ["job_title"]).select(
        *("employee_id", "birthdate", "hiredate", "termdate", "job_title", "salary"),
        typical_salary.cast("double").alias("typical_salary"),
        findings.alias("findings"),
    )
    return checked_df.filter(F.size("findings") > 0)

"""Label and feature definitions for the attrition model.

The default features have two caveats. First, they leak the target: a leaver's tenure ends at the ``termdate`` that
defines the label, so tenure and hire year together reveal it and inflate every hold-out score. Use
:func:`employee_snapshot` to build features without that leakage. Second, they include gender and age, which can be
excluded with :meth:`FeatureSet.without`.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.functions import labels
from crewlens.functions.dates import employment_end_date, fractional_years
from crewlens.functions.numbers import to_decimal_minor_units, rounded_decimal_ratio
from crewlens.operators.skew import Lookup
from crewlens.schemas import DATE

LABEL = "is_terminated"
SHORT_TENURE_YEARS = 2
SENIOR_TENURE_YEARS = 10


@dataclass(frozen=True)
class FeatureSet:
    """The model's input features. Vectors hold numeric then categorical features, each in the order given."""

    numeric: tuple[str, ...] = (
        "age",
        "salary",
        "length_of_hire",
        "year_hired",
        "salary_vs_dept_avg",
        "short_tenure",
        "senior_tenure",
    )
    categorical: tuple[str, ...] = (
        "gender",
        "department",
        "job_title",
        "state",
        "city",
        "education_level",
        "location",
    )

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names in vector order."""
        return self.numeric + self.categorical

    def without(self, *names: str) -> "FeatureSet":
        """Return a copy that excludes the named features."""
        unknown = set(names) - set(self.names)
        if unknown:
            raise ValueError(f"Not among the features: {', '.join(sorted(unknown))}")
        return FeatureSet(
            *(
                tuple(n for n in group if n not in names)
                for group in (self.numeric, self.categorical)
            )
        )


def display_name(feature: str) -> str:
    """Format a feature name for reports, e.g. ``Length Of Hire``."""
    return " ".join(word.capitalize() for word in feature.split("_"))


def attrition_label() -> Column:
    """Return the label column: 1 for employees with a ``termdate``, otherwise 0."""
    return (~labels.is_active()).cast("int").alias(LABEL)


def department_pay(employees: DataFrame) -> Lookup:
    """Build a lookup of salary totals and counts by department, including terminated employees."""
    total_cents = F.sum(to_decimal_minor_units(F.col("salary"), 2)).alias(
        "department_cents"
    )
    return Lookup.measure(
        employees.groupBy("department").agg(
            total_cents, F.count("salary").alias("department_salaries")
        )
    )


def with_features(
    employees: DataFrame,
    as_of: date,
    pay_lookup: Lookup | None = None,
    hq_state: str = labels.HQ_STATE,
) -> DataFrame:
    """Add the label and derived features.

    Salaries are compared with the department averages from ``pay_lookup``, which is built from ``employees`` by default.
    """
    pay_lookup = pay_lookup or department_pay(employees)
    enriched_df = pay_lookup.join(employees, ["department"]).withColumns(
        {
            "age": fractional_years(F.col("birthdate"), F.lit(as_of)),
            "length_of_hire": fractional_years(
                F.col("hiredate"), employment_end_date(as_of)
            ),
        }
    )
    tenure = F.col("length_of_hire")
    salary_times_count = to_decimal_minor_units(F.col("salary"), 2) * F.col(
        "department_salaries"
    )
    return enriched_df.withColumns(
        {
            LABEL: attrition_label(),
            "year_hired": F.year("hiredate"),
            "salary_vs_dept_avg": rounded_decimal_ratio(
                salary_times_count, F.col("department_cents"), 2
            ),
            "short_tenure": F.when(tenure < SHORT_TENURE_YEARS, 1).otherwise(0),
            "senior_tenure": F.when(tenure > SENIOR_TENURE_YEARS, 1).otherwise(0),
            "location": labels.location(hq_state),
            "age_group": labels.age_group(F.col("age")),
        }
    ).drop("department_cents", "department_salaries")


def employee_snapshot(employees: DataFrame, cutoff: date) -> DataFrame:
    """Return point-in-time features for employees active on ``cutoff``, labelled by termination within 12 months."""
    term_date = F.col("termdate")
    active_df = employees.filter(
        (F.col("hiredate") <= cutoff) & (term_date.isNull() | (term_date > cutoff))
    )
    left_within_year = F.when(
        term_date <= F.add_months(F.lit(cutoff), 12), 1
    ).otherwise(0)
    masked_df = active_df.withColumns(
        {"left_within_year": left_within_year, "termdate": F.lit(None).cast(DATE)}
    )
    return with_features(masked_df, cutoff).withColumn(LABEL, F.col("left_within_year"))

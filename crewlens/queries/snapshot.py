"""Access to a directory of HR tables and the intermediate DataFrames shared across queries."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crewlens.operators import integrity, merges, pay
from crewlens.operators.ratings import prepare_stored_reviews
from crewlens.operators.reviews import review_standing, review_summary
from crewlens.operators.workforce import active_scores
from crewlens.plans.salary import build_title_bands
from crewlens.schemas import EMPLOYEE_RECORD
from crewlens.sources.deliveries import require_text_columns
from crewlens.sources.scratch import checkpoint
from crewlens.sources.tables import Store

RUN_DATE_CONF_KEY = "spark.crewlens.runDate"
DEFAULT_RUN_DATE = "2026-04-04"


class Snapshot:
    """The tables in ``data_dir`` as of ``spark.crewlens.runDate``, which has a fixed default for reproducibility."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.store = Store(spark, str(data_dir))
        self.read = self.store.read
        self.as_of = date.fromisoformat(
            spark.conf.get(RUN_DATE_CONF_KEY, DEFAULT_RUN_DATE)
        )

    @cached_property
    def employees(self) -> DataFrame:
        """The employees table."""
        return self.read("employees")

    @cached_property
    def valid_uploads(self) -> DataFrame:
        """Parsed employee uploads that satisfy the table constraints. All employee record columns are required."""
        uploads = self.read("employee_uploads")
        require_text_columns(uploads, EMPLOYEE_RECORD.names, "The employee upload")
        # Checkpoint so the filter does not re-parse the raw values for every constraint.
        return integrity.get_valid_records(
            checkpoint(
                integrity.validate_employee_records(uploads).drop("raw", "violations")
            )
        )

    @cached_property
    def upserted_employees(self) -> DataFrame:
        """Employees with the valid uploads upserted. The stored table is not modified."""
        return checkpoint(
            merges.upserted_employees(self.employees, self.valid_uploads, self.as_of)
        )

    @cached_property
    def risk(self) -> DataFrame:
        """The stored risk scores."""
        return self.read("attrition_risk")

    @cached_property
    def active_scores(self) -> DataFrame:
        """Stored risk scores for active employees, joined to employee attributes."""
        return active_scores(self.risk, self.employees)

    @cached_property
    def bands(self) -> DataFrame:
        """Pay bands recomputed from the source tables."""
        return pay.to_benchmarks(
            build_title_bands(self.employees, self.store), self.as_of
        )

    @cached_property
    def comparison(self) -> DataFrame:
        """Employees joined to pay bands on normalised job title. An employee may match multiple bands."""
        return pay.compare_salaries(self.employees, self.bands)

    @cached_property
    def placed(self) -> DataFrame:
        """One row per employee with their market pay gap, joined on exact job title."""
        return pay.with_market_gap(
            self.employees, pay.build_market_mid_lookup(self.bands)
        )

    @cached_property
    def reviews(self) -> DataFrame:
        """Stored performance ratings converted to scored reviews."""
        return prepare_stored_reviews(self.read("performance_ratings"), self.employees)

    @cached_property
    def standing(self) -> DataFrame:
        """The latest review status for each reviewed employee ID."""
        return review_standing(self.reviews)

    @cached_property
    def summary(self) -> DataFrame:
        """The latest review status for each reviewed employee, joined to employee attributes."""
        return review_summary(self.reviews, self.employees)

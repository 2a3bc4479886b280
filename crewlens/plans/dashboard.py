"""The dashboard job: build the KPI, chart and list tables from the exports."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.functions.dates import run_timestamp
from crewlens.functions.labels import PAY_BANDS, RISK_TIERS, TRENDS, label_counts
from crewlens.functions.numbers import rounded_ratio
from crewlens.functions.text import report_time
from crewlens.operators.ranking import union_by_name
from crewlens.reports import headcount, pay, performance, risk
from crewlens.schemas import LONG, TEXT, schema
from crewlens.session import run_in_parallel
from crewlens.sources.exports import Exports
from crewlens.sources.scratch import (
    checkpoint,
    create_literal_df,
    checkpoint_with_metrics,
)
from crewlens.sources.tables import WriteResult

log = logging.getLogger(__name__)

_INPUT_SIZES = schema(export_name=TEXT, row_count=LONG)


@dataclass(frozen=True)
class Dashboard:
    """The five exports that the dashboard reads. ``people`` is the live export deduplicated to one row per employee."""

    people: DataFrame
    scores: DataFrame
    comparison: DataFrame
    trends: DataFrame
    summary: DataFrame
    row_counts: dict[str, int]

    @classmethod
    def load(cls, exports: Exports) -> "Dashboard":
        """Read and checkpoint each export, and log its row count. Missing exports are treated as empty."""

        def load_export(name: str, *columns: str) -> tuple[DataFrame, dict]:
            return checkpoint_with_metrics(exports.read_or_empty(name).select(*columns))

        export_columns = {
            "hr_live_export": ("employee_id", "status", "department", "gender"),
            "attrition_risk": ("*",),
            "salary_comparison": ("*",),
            "performance_trends": ("review_date", "score"),
            "performance_summary": ("*",),
        }
        loaded = run_in_parallel(
            exports.spark,
            {
                name: partial(load_export, name, *columns)
                for name, columns in export_columns.items()
            },
        )
        row_counts = {name: metrics["rows"] for name, (_, metrics) in loaded.items()}
        log.info("Dashboard inputs: %s", row_counts)
        live_df, *other_dfs = (df for df, _ in loaded.values())
        return cls(checkpoint(live_df.distinct()), *other_dfs, row_counts)

    def kpis(self) -> DataFrame:
        """Return all KPIs in a single row. Empty inputs produce zeros."""
        known_bands = {
            name: label for name, label in PAY_BANDS.items() if label != "Unknown"
        }
        scored_count = F.count_if(F.col("risk_label").isin(*RISK_TIERS.values())).alias(
            "total_scored"
        )
        total_count = F.count("*")
        active_count = F.count_if(_has_active_status())
        kpi_rows = union_by_name(
            [
                self.people.agg(
                    total_count.alias("total_employees"),
                    active_count.alias("active"),
                    (total_count - active_count).alias("terminated"),
                    F.zeroifnull(
                        rounded_ratio(active_count * 100, total_count, 1)
                    ).alias("pct_active"),
                ),
                self.scores.agg(*label_counts("risk_label", RISK_TIERS), scored_count),
                self.comparison.agg(*label_counts("salary_band", known_bands)),
                self.summary.agg(
                    *label_counts("trend_direction", TRENDS),
                    F.count_if("at_risk_flag").alias("at_risk"),
                ),
            ]
        )
        return kpi_rows.agg(*(F.max(name).alias(name) for name in kpi_rows.columns))

    def scores_with_department(self) -> DataFrame:
        """Return the risk scores, filling null departments from the live export."""
        missing_department = F.col("department").isNull()
        departments = self.people.select("employee_id", "department")
        filled = (
            self.scores.filter(missing_department)
            .drop("department")
            .join(departments, "employee_id", "left")
        )
        return self.scores.filter(~missing_department).unionByName(filled)

    def inputs(self, run_time: date) -> DataFrame:
        """Return each export's row count with the report timestamp, so viewers can check data freshness."""
        counts = create_literal_df(
            self.people.sparkSession, self.row_counts.items(), _INPUT_SIZES
        )
        return counts.withColumn(
            "reported_at", report_time(run_timestamp(run_time))
        ).orderBy("export_name")

    def publish(self, target: Exports, run_time: date) -> dict[str, WriteResult]:
        """Write the KPIs, five chart tables, three lists and the input row counts, each as ``dashboard_NAME``."""
        table_builders = {
            "inputs": lambda: self.inputs(run_time),
            "kpis": self.kpis,
            "departments": lambda: headcount.largest_departments(self.people),
            "genders": lambda: headcount.gender_mix(self.people),
            "risk_by_department": lambda: risk.get_highest_risk_departments(
                self.scores_with_department()
            ),
            "gap_by_role": lambda: pay.most_underpaid_roles(self.comparison),
            "score_by_year": lambda: performance.yearly_scores(self.trends).orderBy(
                "review_year"
            ),
            "highest_risk": lambda: risk.get_highest_risk_employees(self.scores),
            "most_underpaid": lambda: pay.most_underpaid_employees(self.comparison),
            "declining": lambda: performance.declining_performers(self.summary),
        }

        def write_table(name: str) -> WriteResult:
            return target.write(f"dashboard_{name}", table_builders[name]())

        return run_in_parallel(
            target.spark, {name: partial(write_table, name) for name in table_builders}
        )


def input_status(exports: Exports) -> DataFrame:
    """Report whether each dashboard input exists, its row count, and one metric as a sanity check."""
    check_metrics = {
        "hr_live_export": F.count_distinct(
            F.when(_has_active_status(), F.col("employee_id"))
        ),
        "attrition_risk": F.count_if(F.col("risk_label") == "High"),
        "salary_comparison": F.count_if(F.col("salary_band") == "Below Market"),
        "performance_trends": F.count_distinct("review_year"),
        "performance_summary": F.count_if(F.col("trend_direction") == "Declining"),
    }
    return union_by_name(
        exports.read_or_empty(name).agg(
            F.lit(name).alias("export_name"),
            F.lit(exports.path(name) is not None).alias("found"),
            F.count("*").alias("row_count"),
            metric.alias("headline"),
        )
        for name, metric in check_metrics.items()
    )


def _has_active_status() -> Column:
    """Return a predicate matching active employees. A missing status is treated as active."""
    return F.col("status").isNull() | (F.lower("status") == "active")

"""The salary task: build a pay band per title, then compare each employee's salary to it."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.errors import SourceUnavailable
from crewlens.functions.labels import PAY_BANDS, label_counts
from crewlens.functions.numbers import exact_mean
from crewlens.operators import pay, wages
from crewlens.session import run_in_parallel
from crewlens.sources.exports import Exports
from crewlens.sources.scratch import checkpoint, checkpoint_with_metrics
from crewlens.sources.tables import TableSource, WriteResult

log = logging.getLogger(__name__)


def ingest_wage_responses(responses: DataFrame) -> DataFrame:
    """Return the latest wage for each series. Skip failed and malformed responses and log their counts."""
    parsed, metrics = checkpoint_with_metrics(
        wages.parse_responses(responses), *wages.response_error_counts()
    )
    log.info("Wage-service replies: %s", metrics)
    return wages.get_latest_wages(wages.extract_wage_entries(parsed))


def build_title_bands(
    employees: DataFrame, market: TableSource, use_wage_service: bool = True
) -> DataFrame:
    """Resolve each title's pay band, falling back to static and internal bands if wage responses are unavailable."""
    market_bands = None
    if use_wage_service:
        try:
            entries = wages.extract_wage_entries(
                wages.parse_responses(market.read("wage_responses"))
            )
            market_bands = wages.wage_bands(
                market.read("title_series"), wages.get_latest_wages(entries)
            )
        except SourceUnavailable as error:
            log.warning("Using static and internal pay bands only: %s", error)
    return pay.resolve_title_bands(
        employees, market.read("static_pay_bands"), market_bands
    )


def export_benchmarks(
    employees: DataFrame,
    market: TableSource,
    exports: Exports,
    as_of: date,
    use_wage_service: bool = True,
) -> WriteResult:
    """Write ``salary_benchmark``, and list the titles without a pay band in ``unbanded_titles``."""
    title_bands = checkpoint(build_title_bands(employees, market, use_wage_service))
    unbanded = title_bands.filter(
        F.col("source").isNull() & F.col("job_title").isNotNull()
    ).select("job_title", "headcount")
    write_results = run_in_parallel(
        exports.spark,
        {
            "bands": lambda: exports.write(
                "salary_benchmark", pay.to_benchmarks(title_bands, as_of)
            ),
            "unbanded": lambda: exports.write("unbanded_titles", unbanded),
        },
    )
    return write_results["bands"]


def export_salaries(
    employees: DataFrame,
    market: TableSource,
    exports: Exports,
    as_of: date,
    use_wage_service: bool = True,
) -> dict[str, WriteResult]:
    """Write ``salary_benchmark`` and ``salary_comparison``, reporting the count per band and the mean gap."""
    benchmark_result = export_benchmarks(
        employees, market, exports, as_of, use_wage_service
    )
    comparison_result = exports.write(
        "salary_comparison",
        pay.compare_salaries(employees, benchmark_result.rows),
        *label_counts("salary_band", PAY_BANDS),
        exact_mean(F.col("salary_vs_market_pct"), 1).alias("mean_gap_pct"),
    )
    return {
        "salary_benchmark": benchmark_result,
        "salary_comparison": comparison_result,
    }

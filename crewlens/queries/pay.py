"""Queries for market wages, pay bands and salary-to-market comparisons."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.operators import pay, wages
from crewlens.plans import salary
from crewlens.queries.snapshot import Snapshot
from crewlens.reports import pay as reports
from crewlens.sources.exports import Exports
from crewlens.sources.scratch import checkpoint


def wage_series_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the current annual wage for each series from the raw wage service responses."""
    return salary.ingest_wage_responses(
        Snapshot(spark, data_dir).read("wage_responses")
    )


def wage_series_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series to fetch from the wage service, batched into requests."""
    data = Snapshot(spark, data_dir)
    return wages.batch_required_series(data.employees, data.read("title_series"))


def title_pay_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact internal salary quartiles per job title."""
    return pay.pay_quartiles(Snapshot(spark, data_dir).employees)


def approx_title_pay_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary quartiles per job title in a single pass."""
    return pay.approx_pay_quartiles(Snapshot(spark, data_dir).employees)


def build_salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a pay band per title from the wage service, falling back to static bands, then internal quartiles."""
    data = Snapshot(spark, data_dir)
    return salary.export_benchmarks(
        data.employees, data.store, Exports.scratch(spark), data.as_of
    ).rows


def salary_comparison_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full salary task: export the bands, then each employee's classification as below, at or above market."""
    data = Snapshot(spark, data_dir)
    write_results = salary.export_salaries(
        data.employees, data.store, Exports.scratch(spark), data.as_of
    )
    return write_results["salary_comparison"].rows


def benchmark_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of employees with a market benchmark, an internal benchmark or no benchmark."""
    data = Snapshot(spark, data_dir)
    return reports.benchmark_coverage(
        salary.build_title_bands(data.employees, data.store)
    )


def title_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistently spelled job titles, which cause missed market band matches and duplicate report rows."""
    data = Snapshot(spark, data_dir)
    return reports.find_title_variants(
        checkpoint(salary.build_title_bands(data.employees, data.store))
    )


def best_benchmark_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each employee to the single best-matching stored benchmark to avoid double counting."""
    data = Snapshot(spark, data_dir)
    return pay.match_best_benchmarks(
        data.employees, data.read("salary_benchmarks"), data.as_of
    )


def pay_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and mean market gap for each pay band."""
    return reports.band_summary(Snapshot(spark, data_dir).comparison)


def most_underpaid_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten job titles paid furthest below market on average."""
    return reports.most_underpaid_roles(Snapshot(spark, data_dir).comparison)


def most_underpaid_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 employees paid furthest below market, with amounts formatted for display."""
    return reports.most_underpaid_employees(Snapshot(spark, data_dir).comparison)


def role_pay_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each job title's mean salary with its market midpoint."""
    return reports.pay_by_role(Snapshot(spark, data_dir).comparison)


def department_pay_band_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees by department and pay band."""
    return reports.department_band_counts(Snapshot(spark, data_dir).comparison)


def over_under_market_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all employees by market gap."""
    return reports.market_ranking(Snapshot(spark, data_dir).comparison)


def market_adjustment_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's payroll and the cost of raising below-market salaries to the market midpoint."""
    return reports.adjustment_cost(Snapshot(spark, data_dir).placed)

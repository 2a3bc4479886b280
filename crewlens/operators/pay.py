"""Pay bands per job title, and each employee's gap to market."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.functions.labels import is_active, salary_band
from crewlens.functions.numbers import market_gap_pct
from crewlens.functions.text import loose_title
from crewlens.operators.percentiles import exact_percentiles
from crewlens.operators.ranking import get_latest_per_key, union_by_name
from crewlens.operators.skew import Lookup
from crewlens.schemas import BAND, EXPORTS

QUARTILES = {"pay_low": 0.25, "pay_mid": 0.5, "pay_high": 0.75}
MIN_SALARIES = 3

# Pay band sources, highest priority first.
WAGE_SERVICE, STATIC, INTERNAL = BAND_SOURCES = (
    "BLS OES",
    "static",
    "internal_quartiles",
)


def pay_quartiles(employees: DataFrame, min_salaries: int = MIN_SALARIES) -> DataFrame:
    """Compute exact salary quartiles, in whole units, per title with enough salaries. Includes former employees."""
    quartiles = exact_percentiles(employees, "job_title", "salary", QUARTILES)
    return quartiles.filter(F.col("value_count") >= min_salaries).select(
        "job_title",
        F.col("value_count").alias("salary_count"),
        *(F.bround(name, 0).cast("double").alias(name) for name in QUARTILES),
    )


def approx_pay_quartiles(
    employees: DataFrame, min_salaries: int = MIN_SALARIES, accuracy: int = 1000
) -> DataFrame:
    """Estimate salary quartiles in one pass using mergeable sketches, with relative rank error up to ``1 / accuracy``."""
    quartiles = F.percentile_approx(
        F.col("salary").cast("double"), list(QUARTILES.values()), accuracy
    )
    salaries = employees.filter(
        F.col("job_title").isNotNull() & F.col("salary").isNotNull()
    )
    title_stats = salaries.groupBy("job_title").agg(
        F.count("*").alias("salary_count"), quartiles.alias("pay")
    )
    return title_stats.filter(F.col("salary_count") >= min_salaries).select(
        "job_title",
        "salary_count",
        *(F.col("pay")[i].alias(name) for i, name in enumerate(QUARTILES)),
    )


def resolve_title_bands(
    employees: DataFrame, static_bands: DataFrame, market_bands: DataFrame | None = None
) -> DataFrame:
    """Return each employee job title with its ``headcount`` and the highest-priority band that matches it exactly.

    A title that has no market band, no static band and too few salaries keeps null amounts and a null ``source``.
    """
    bands_by_source = {
        STATIC: static_bands.select("job_title", "band_low", "band_mid", "band_high"),
        INTERNAL: pay_quartiles(employees).select("job_title", *QUARTILES),
    }
    if market_bands is not None:
        bands_by_source[WAGE_SERVICE] = market_bands.select("job_title", *BAND.names)

    def with_source_priority(source: str, bands: DataFrame) -> DataFrame:
        amounts = (
            F.col(column).cast("double").alias(name)
            for column, name in zip(bands.columns[1:], BAND.names)
        )
        band = F.struct(*amounts, F.lit(source).alias("source")).alias("band")
        return bands.select(
            "job_title", band, F.lit(BAND_SOURCES.index(source)).alias("tier")
        )

    headcounts = employees.groupBy("job_title").agg(F.count("*").alias("headcount"))
    candidates = union_by_name(
        [
            headcounts,
            *(
                with_source_priority(source, bands)
                for source, bands in bands_by_source.items()
            ),
        ]
    )
    best_bands = candidates.groupBy("job_title").agg(
        F.max("headcount").alias("headcount"), F.min_by("band", "tier").alias("band")
    )
    return best_bands.filter(F.col("headcount").isNotNull()).select(
        "job_title", "headcount", "band.*"
    )


def to_benchmarks(title_bands: DataFrame, as_of: date) -> DataFrame:
    """Convert the rows of :func:`resolve_title_bands` that have a band to benchmarks dated ``as_of``."""
    benchmarks = title_bands.filter(F.col("source").isNotNull()).withColumn(
        "as_of_date", F.lit(as_of)
    )
    return benchmarks.select(EXPORTS["salary_benchmark"].names)


def compare_salaries(employees: DataFrame, bands: DataFrame) -> DataFrame:
    """Compare each salary with every band for its title, ignoring case and padding. Unmatched employees are kept."""
    lookup = Lookup.measure(
        bands.select(
            loose_title(F.col("job_title")).alias("title_key"), *BAND.names, "source"
        )
    )
    joined = lookup.join(
        employees.withColumn("title_key", loose_title(F.col("job_title"))),
        ["title_key"],
    )
    return _with_gap(joined).select(EXPORTS["salary_comparison"].names)


def build_market_mid_lookup(bands: DataFrame) -> Lookup:
    """Build a lookup of each title's market midpoint and its source, for use with :func:`with_market_gap`."""
    return Lookup.measure(bands.select("job_title", "benchmark_mid", "source"))


def with_market_gap(employees: DataFrame, midpoint_lookup: Lookup) -> DataFrame:
    """Add the market midpoint, the gap to it and ``salary_band`` by exact title match, with one row per employee."""
    return _with_gap(midpoint_lookup.join(employees, ["job_title"]))


def below_market_alerts(records: DataFrame, midpoint_lookup: Lookup) -> DataFrame:
    """Return the incoming records in which an active employee's salary is below market."""
    compared = with_market_gap(
        records.filter(F.col("employee_id").isNotNull() & is_active()), midpoint_lookup
    )
    return compared.filter(F.col("salary_band") == "Below Market").select(
        "row_id",
        "employee_id",
        "job_title",
        "salary",
        "benchmark_mid",
        "salary_vs_market_pct",
        "source",
    )


def join_stored_benchmarks(
    df: DataFrame, benchmarks: DataFrame, *columns: Column | str
) -> DataFrame:
    """Add ``columns`` from every national or same-state benchmark that matches a row's title, ignoring case."""
    title_key = F.lower("job_title").alias("title_key")
    lookup = Lookup.measure(
        benchmarks.select(title_key, F.col("state").alias("benchmark_state"), *columns)
    )
    state_condition = F.col("benchmark_state").isNull() | (
        F.col("benchmark_state") == F.col("state")
    )
    return lookup.join(
        df.select("*", title_key), ["title_key"], where=state_condition
    ).drop("title_key")


def match_best_benchmarks(
    employees: DataFrame, benchmarks: DataFrame, as_of: date
) -> DataFrame:
    """Match each employee to the best stored benchmark dated on or before ``as_of``.

    Prefer state over national benchmarks, then the latest date, then an exact title match, then the largest id.
    Matches are resolved once per title and state, which avoids join fan-out and a shuffle of the employee rows.
    """
    candidates = join_stored_benchmarks(
        employees.select("job_title", "state").distinct(),
        benchmarks.filter(F.col("as_of_date") <= as_of),
        F.col("id").alias("benchmark_id"),
        F.col("job_title").alias("spelling"),
        "as_of_date",
        "benchmark_mid",
    ).filter(F.col("benchmark_id").isNotNull())
    is_exact_match = F.col("spelling") == F.col("job_title")
    priority_order = (
        F.col("benchmark_state").isNotNull(),
        "as_of_date",
        is_exact_match,
        "benchmark_id",
    )
    benchmark_cols = ("benchmark_id", "benchmark_state", "as_of_date", "benchmark_mid")

    # A struct join key makes the comparison null-safe, so employees with no state still match their national band.
    join_key = F.struct("job_title", "state").alias("post")
    lookup = Lookup.measure(
        get_latest_per_key(candidates, ["job_title", "state"], *priority_order).select(
            join_key, *benchmark_cols
        )
    )
    gap = market_gap_pct(F.col("salary"), F.col("benchmark_mid"), ties_to_even=False)
    return lookup.join(employees.select("*", join_key), ["post"]).select(
        "employee_id",
        "job_title",
        "salary",
        *benchmark_cols,
        gap.alias("salary_vs_market_pct"),
    )


def _with_gap(df: DataFrame) -> DataFrame:
    gap_df = df.withColumn(
        "salary_vs_market_pct", market_gap_pct(F.col("salary"), F.col("benchmark_mid"))
    )
    return gap_df.withColumn("salary_band", salary_band(F.col("salary_vs_market_pct")))

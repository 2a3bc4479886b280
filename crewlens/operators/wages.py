"""Extract market wages from the raw responses of the public wage service."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.functions.cells import read_number
from crewlens.operators.ranking import number_rows

SERIES_PER_REQUEST = 50

# A pay band as multiples of the market wage.
BAND_FACTORS = {
    "benchmark_low": Decimal("0.70"),
    "benchmark_mid": Decimal("1.00"),
    "benchmark_high": Decimal("1.40"),
}

ENTRY_SCHEMA = "struct<seriesID: string, data: array<struct<value: string>>>"
REPLY_SCHEMA = f"status string, Results struct<series: array<{ENTRY_SCHEMA}>>"
ENTRY_ORDER = ("fetched_at", "response_id", "position")

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into a ``series`` array and an ``outcome``: ``succeeded``, ``failed`` or ``malformed``."""
    # from_json stops reading after the first value. Wrap the body in an array to detect trailing content.
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), "body", F.lit(", 0]"))) == 2
    )
    parsed = responses.withColumn(
        "reply",
        F.when(is_single_value, F.from_json("body", REPLY_SCHEMA, _STRICT_JSON)),
    )
    status = F.col("reply.status")
    outcome = F.when(status == "REQUEST_SUCCEEDED", "succeeded").when(
        status.isNotNull(), "failed"
    )
    return parsed.select(
        "response_id",
        "fetched_at",
        outcome.otherwise("malformed").alias("outcome"),
        "reply.Results.series",
    )


def response_error_counts() -> list[Column]:
    """Return aggregates that count the failed and malformed responses from :func:`parse_responses`."""
    return [
        F.count_if(F.col("outcome") == outcome).alias(outcome)
        for outcome in ("failed", "malformed")
    ]


def extract_wage_entries(responses: DataFrame) -> DataFrame:
    """Explode successful responses into one row per non-empty series entry, with its latest raw value as ``figure``."""
    series = F.when(F.col("outcome") == "succeeded", F.col("series"))
    entries = responses.select(
        "response_id", "fetched_at", F.posexplode(series).alias("position", "entry")
    )
    return entries.filter(
        F.col("entry.seriesID").isNotNull() & (F.size("entry.data") > 0)
    ).select(
        F.col("entry.seriesID").alias("series_id"),
        F.get("entry.data", 0)["value"].alias("figure"),
        *ENTRY_ORDER,
    )


def get_latest_wages(entries: DataFrame) -> DataFrame:
    """Return each series' latest wage: 0 if missing, null if unparseable, with no fallback to earlier entries."""
    latest = F.max(F.struct(*ENTRY_ORDER, "figure")).alias("last")
    wage = read_number(
        F.replace(F.coalesce("last.figure", F.lit("0")), F.lit(","))
    ).alias("wage")
    per_series = entries.groupBy("series_id").agg(
        latest, F.count("*").alias("entry_count")
    )
    return per_series.select(
        "series_id", wage, "last.response_id", "last.fetched_at", "entry_count"
    )


def wage_bands(title_series: DataFrame, wages: DataFrame) -> DataFrame:
    """Build a pay band, rounded to whole units, for each mapped title whose series has a positive wage."""
    amounts = (
        F.bround(F.col("wage") * factor, 0).cast("double").alias(name)
        for name, factor in BAND_FACTORS.items()
    )
    title_wages = title_series.join(wages.filter(F.col("wage") > 0), "series_id")
    return title_wages.select("job_title", "series_id", *amounts, "response_id")


def batch_required_series(
    employees: DataFrame, title_series: DataFrame, batch_size: int = SERIES_PER_REQUEST
) -> DataFrame:
    """Batch the series mapped to the employees' job titles into requests within the service's size limit."""
    matched_titles = title_series.join(
        employees.select("job_title").distinct(), "job_title"
    )
    required_series = matched_titles.groupBy("series_id").agg(
        F.count("*").alias("title_count")
    )
    numbered = number_rows(required_series, "request_no", ["series_id"]).rows
    return numbered.withColumn(
        "request_no", F.ceil(F.col("request_no") / batch_size).cast("int")
    )

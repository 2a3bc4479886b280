"""Exact percentiles per group, for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module first uses a histogram to find
the narrow bins that contain the target positions, then sorts only the values in those bins.
"""

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewlens.operators.skew import Lookup

# Bins are 0.2% wide, giving at most about 23,000 per group for amounts of up to ten digits.
BINS_PER_LOG_UNIT = 500


def log_bin(amount: Column) -> Column:
    """Return the log-scale bin index of an amount. The mapping preserves sort order."""
    amount = amount.cast("double")
    return F.floor(F.signum(amount) * F.log1p(F.abs(amount)) * BINS_PER_LOG_UNIT)


def exact_percentiles(
    df: DataFrame,
    key: str,
    value_col: str,
    percentiles: Mapping[str, float],
    times: str | None = None,
) -> DataFrame:
    """Compute ``value_count`` and one column per entry of ``percentiles`` for each non-null ``key`` that has values.

    With the n non-null values sorted ascending and indexed from 0, percentile p is the value at position p * (n - 1),
    interpolated linearly between adjacent values. Decimal inputs give exact decimal results. For pre-aggregated
    input, ``times`` names the column that holds each value's frequency.
    """
    frequency = (F.col(times) if times else F.lit(1)).alias("_times")
    count_expr = F.sum("_times").alias("count")
    binned = df.select(key, value_col, frequency).filter(
        F.col(key).isNotNull() & F.col(value_col).isNotNull()
    )
    binned = binned.withColumn("bin", log_bin(F.col(value_col)))
    positions = {
        name: F.lit(Decimal(str(p))) * (F.col("value_count") - 1)
        for name, p in percentiles.items()
    }

    histogram = binned.groupBy(key, "bin").agg(count_expr)
    histogram = histogram.withColumns(
        {
            "start": _preceding_row_count(key, "bin"),
            "value_count": F.sum("count").over(Window.partitionBy(key)),
        }
    )
    target_bins = histogram.filter(
        reduce(
            or_,
            (
                _contains_position(F.floor(p)) | _contains_position(F.ceil(p))
                for p in positions.values()
            ),
        )
    )
    target_bins = target_bins.select(
        key,
        "bin",
        "value_count",
        (F.col("start") - _preceding_row_count(key, "bin")).alias("skipped"),
    )

    candidates = Lookup.measure(target_bins).join(binned, [key, "bin"], "inner")
    candidates = candidates.groupBy(key, "value_count", "skipped", value_col).agg(
        count_expr
    )
    candidates = candidates.withColumn(
        "start", F.col("skipped") + _preceding_row_count(key, value_col)
    )

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(F.when(_contains_position(round_fn(position)), F.col(value_col)))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * (position % 1)

    return candidates.groupBy(key, "value_count").agg(
        *(interpolate(p).alias(name) for name, p in positions.items())
    )


def _preceding_row_count(key: str, order_by: str) -> Column:
    cumulative_window = (
        Window.partitionBy(key)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("count").over(cumulative_window) - F.col("count")


def _contains_position(position: Column) -> Column:
    return (F.col("start") <= position) & (position < F.col("start") + F.col("count"))

"""Exact feature drift metrics between two workforce snapshots."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewlens.ml.encoding import MISSING_CATEGORY
from crewlens.ml.features import FeatureSet
from crewlens.operators.percentiles import log_bin
from crewlens.operators.ranking import union_by_name
from crewlens.schemas import text_schema
from crewlens.sources.scratch import checkpoint, create_literal_df

_SIDES = ("before", "after")


def feature_drift(
    before_df: DataFrame, after_df: DataFrame, features: FeatureSet = FeatureSet()
) -> DataFrame:
    """Return each feature's null counts per snapshot, ``distance`` from 0 to 1, and ``unseen_rows`` in ``after_df``.

    Numeric features use the Kolmogorov-Smirnov statistic, and values outside the range of ``before_df`` are unseen.
    Categorical features use total variation distance, with nulls treated as ``Unknown``.
    Both ``distance`` and ``unseen_rows`` are null if either snapshot has no values.
    """
    snapshots_df = union_by_name(
        [
            before_df.withColumn("side", F.lit("before")),
            after_df.withColumn("side", F.lit("after")),
        ]
    )
    metric_dfs = [
        create_literal_df(
            before_df.sparkSession, zip(features.names), text_schema("feature")
        )
    ]
    if features.numeric:
        counts_df = _value_counts(
            snapshots_df,
            {name: F.col(name).cast("double") for name in features.numeric},
        )
        metric_dfs += [
            _null_counts(counts_df),
            _numeric_drift(counts_df.dropna(subset=["value"])),
        ]
    if features.categorical:
        counts_df = _value_counts(
            snapshots_df, {name: F.col(name) for name in features.categorical}
        )
        metric_dfs += [
            _null_counts(counts_df),
            _categorical_drift(counts_df.fillna(MISSING_CATEGORY, ["value"])),
        ]
    null_counts = (
        F.zeroifnull(F.max(f"nulls_{side}")).alias(f"nulls_{side}") for side in _SIDES
    )
    unseen_count = F.max(F.when(F.col("distance").isNotNull(), F.col("unseen_rows")))
    by_feature = union_by_name(metric_dfs).groupBy("feature")
    return by_feature.agg(
        *null_counts,
        F.max("distance").alias("distance"),
        unseen_count.alias("unseen_rows"),
    )


def _value_counts(snapshots_df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    unpivoted_df = snapshots_df.withColumns(dict(features)).unpivot(
        "side", list(features), "feature", "value"
    )
    count_exprs = (F.count_if(F.col("side") == side).alias(side) for side in _SIDES)
    return checkpoint(unpivoted_df.groupBy("feature", "value").agg(*count_exprs))


def _null_counts(counts_df: DataFrame) -> DataFrame:
    nulls_df = counts_df.filter(F.col("value").isNull())
    return nulls_df.select(
        "feature", *(F.col(side).alias(f"nulls_{side}") for side in _SIDES)
    )


def _numeric_drift(counts_df: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic and the out-of-range row count for each feature.

    Cumulative counts are computed across bins and then within each bin, so no task holds all of a feature's values.
    """
    counts_df = counts_df.withColumn("bin", log_bin(F.col("value")))
    feature_window = Window.partitionBy("feature")
    # The number of bins per feature is bounded regardless of table size.
    bins_df = counts_df.groupBy("feature", "bin").agg(
        *(
            (
                F.sum(F.sum(side)).over(feature_window.orderBy("bin")) - F.sum(side)
            ).alias(f"below_{side}")
            for side in _SIDES
        ),
        *(
            F.sum(F.sum(side)).over(feature_window).alias(f"all_{side}")
            for side in _SIDES
        ),
    )
    bin_window = Window.partitionBy("feature", "bin").orderBy("value")
    cumulative_df = counts_df.join(
        F.broadcast(bins_df), ["feature", "bin"]
    ).withColumns(
        {
            f"up_to_{side}": F.col(f"below_{side}") + F.sum(side).over(bin_window)
            for side in _SIDES
        }
    )
    cdf_diff = F.abs(
        F.try_divide("up_to_before", "all_before")
        - F.try_divide("up_to_after", "all_after")
    )
    is_out_of_range = (F.col("up_to_before") == 0) | (
        F.col("up_to_before") - F.col("before") == F.col("all_before")
    )
    return cumulative_df.groupBy("feature").agg(
        F.max(cdf_diff).alias("distance"), _count_unseen_rows(is_out_of_range)
    )


def _categorical_drift(counts_df: DataFrame) -> DataFrame:
    totals_df = counts_df.groupBy("feature").agg(
        *(F.sum(side).alias(f"all_{side}") for side in _SIDES)
    )
    category_counts_df = counts_df.groupBy("feature", "value").agg(
        *(F.sum(side).alias(side) for side in _SIDES)
    )
    # A common denominator makes the differences integers, so their sum is exact in any order.
    total_before, total_after = (
        F.col(f"all_{side}").cast("decimal(14,0)") for side in _SIDES
    )
    abs_diff_sum = F.sum(
        F.abs(F.col("before") * total_after - F.col("after") * total_before)
    ).cast("double")
    distance = F.try_divide(
        abs_diff_sum, F.max(2 * total_before * total_after).cast("double")
    )
    joined_df = category_counts_df.join(F.broadcast(totals_df), "feature")
    return joined_df.groupBy("feature").agg(
        distance.alias("distance"), _count_unseen_rows(F.col("before") == 0)
    )


def _count_unseen_rows(is_unseen: Column) -> Column:
    return F.sum(F.when(is_unseen, F.col("after")).otherwise(0)).alias("unseen_rows")

"""Stratified splits and class balancing. All sampling is hash-based, so task retries are deterministic."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.errors import TooFewExamples
from crewlens.ml.features import LABEL
from crewlens.operators.neighbours import nearest_neighbours, uniform
from crewlens.operators.ranking import NumberedRows, number_rows
from crewlens.operators.skew import Lookup

SEED = 42
TEST_SHARE = 0.2
NEIGHBOURS = 5


def with_holdout_split(
    df: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: ``test`` for ``test_fraction`` of each class, to the nearest row, otherwise ``train``."""
    shuffled = _shuffle_within_classes(df, seed)
    num_stayers, num_leavers = (
        math.floor(shuffled.group_sizes.get(label, 0) * test_fraction + 0.5)
        for label in (0, 1)
    )
    is_test = F.col("_draw") <= F.when(F.col(LABEL) == 1, num_leavers).otherwise(
        num_stayers
    )
    return shuffled.rows.withColumn(
        "split", F.when(is_test, "test").otherwise("train")
    ).drop("_draw")


def stratified_sample(df: DataFrame, sample_size: int, seed: int = SEED) -> DataFrame:
    """Sample ``sample_size`` rows (or all, if there are fewer), preserving class proportions to the nearest row."""
    # Invert the seed so that the sample is independent of the holdout split.
    shuffled = _shuffle_within_classes(df, ~seed)
    num_leavers = round(
        shuffled.group_sizes.get(1, 0) * sample_size / max(shuffled.count, sample_size)
    )
    class_quota = F.when(F.col(LABEL) == 1, num_leavers).otherwise(
        sample_size - num_leavers
    )
    return shuffled.rows.filter(F.col("_draw") <= class_quota).drop("_draw")


def with_folds(df: DataFrame, folds: int, seed: int = SEED) -> DataFrame:
    """Add a 1-based ``fold`` column. Within each class, fold sizes differ by at most one row."""
    shuffled_df = _shuffle_within_classes(df, seed).rows
    return shuffled_df.withColumn(
        "fold", ((F.col("_draw") - 1) % folds + 1).cast("int")
    ).drop("_draw")


def class_counts(df: DataFrame) -> tuple[int, int]:
    """Return the row count per class as (stayers, leavers)."""
    return tuple(
        df.agg(*(F.count_if(F.col(LABEL) == label) for label in (0, 1))).first()
    )


def require_min_class_size(
    counts: tuple[int, int], num_neighbours: int = NEIGHBOURS
) -> None:
    """Raise ``TooFewExamples`` unless each class has more than ``num_neighbours`` rows."""
    if min(counts) <= num_neighbours:
        raise TooFewExamples(
            f"Each class needs at least {num_neighbours + 1} rows; there are {counts[0]} stayers and {counts[1]} leavers"
        )


def generate_smote_samples(
    df: DataFrame, num_neighbours: int = NEIGHBOURS, seed: int = SEED
) -> DataFrame:
    """Generate enough synthetic minority-class rows with SMOTE to match the size of the majority class.

    ``df`` must have ``employee_id``, the label and a ``features`` array. Each new row is interpolated by ``weight``
    between a ``base_id`` row, chosen round-robin, and one of its nearest minority neighbours. See Chawla et al.,
    "SMOTE: Synthetic Minority Over-sampling Technique", JAIR 16, 2002.
    """
    counts = class_counts(df)
    require_min_class_size(counts, num_neighbours)
    minority_label = int(counts[1] <= counts[0])
    minority_df = _shuffle_within_classes(
        df.filter(F.col(LABEL) == minority_label), seed
    ).rows
    minority_df = minority_df.select("_draw", "employee_id", "features")
    neighbour_pairs_df = (
        nearest_neighbours(minority_df, "_draw", num_neighbours)
        .join(minority_df.toDF("_draw", "base_id", "start"), "_draw")
        .join(minority_df.toDF("neighbour", "neighbour_id", "end"), "neighbour")
    )
    sample_id = F.col("id")
    sample_params_df = df.sparkSession.range(1, max(counts) - min(counts) + 1).select(
        sample_id.alias("synthetic_no"),
        ((sample_id - 1) % min(counts) + 1).alias("_draw"),
        (F.floor(uniform(sample_id, seed, "neighbour") * num_neighbours) + 1)
        .cast("int")
        .alias("neighbour_rank"),
        uniform(sample_id, seed, "weight").alias("weight"),
    )
    interpolated = F.zip_with(
        "start", "end", lambda start, end: start + F.col("weight") * (end - start)
    )
    return (
        Lookup.measure(neighbour_pairs_df)
        .join(sample_params_df, ["_draw", "neighbour_rank"], "inner")
        .withColumns({LABEL: F.lit(minority_label), "features": interpolated})
        .select("synthetic_no", LABEL, "base_id", "neighbour_id", "weight", "features")
    )


def balance_classes(
    df: DataFrame, num_neighbours: int = NEIGHBOURS, seed: int = SEED
) -> DataFrame:
    """Union ``df`` with the output of :func:`generate_smote_samples`. Only synthetic rows have a ``synthetic_no``."""
    return df.unionByName(
        generate_smote_samples(df, num_neighbours, seed), allowMissingColumns=True
    )


def _shuffle_within_classes(df: DataFrame, seed: int) -> NumberedRows:
    """Number the rows of each class in seeded random order. Duplicate IDs are spread by their source partition."""
    sort_keys = [F.xxhash64(F.lit(seed), "employee_id"), "employee_id", "_origin"]
    numbered = number_rows(
        df.withColumn("_origin", F.spark_partition_id()),
        "_draw",
        sort_keys,
        within=LABEL,
    )
    return NumberedRows(numbered.rows.drop("_origin"), numbered.group_sizes)

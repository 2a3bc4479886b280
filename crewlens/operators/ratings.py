"""Conversion of ratings to scored reviews, the input of :mod:`crewlens.operators.reviews`."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.functions.cells import is_blank, read_cell
from crewlens.schemas import REVIEW_CELLS
from crewlens.sources.scratch import write_scratch_table
from crewlens.sources.tables import conform_to_schema, require_columns

# Numeric score for each rating label. Labels must match exactly.
LABEL_SCORES = {
    "Excellent": 5,
    "Outstanding": 5,
    "Exceeds Expectations": 5,
    "Good": 4,
    "Satisfactory": 3,
    "Meets Expectations": 3,
    "Needs Improvement": 2,
    "Below Expectations": 2,
    "Poor": 1,
}
NEUTRAL_SCORE = 3.0

REQUIRED_RATING_COLUMNS = ("employee_id", "review_date", "performance")

_REVIEW_PROBE_LIMIT = 10


def with_scores(
    ratings: DataFrame,
    labels_only: bool,
    label_scores: Mapping[str, float] = LABEL_SCORES,
) -> DataFrame:
    """Cast ``score`` to double, filling nulls from the ``performance`` label.

    An unknown label maps to null, or to the neutral score if ``labels_only`` is true.
    """
    score_map = F.create_map(*map(F.lit, chain.from_iterable(label_scores.items())))
    fallback = F.lit(NEUTRAL_SCORE if labels_only else None)
    score = F.coalesce(
        F.col("score").cast("double"),
        F.try_element_at(score_map, "performance"),
        fallback,
    )
    return ratings.withColumn("score", score)


def has_scored_reviews(ratings: DataFrame, employees: DataFrame) -> bool:
    """Return whether any known employee has a review with a numeric score. Probing a few rows usually avoids the join."""
    scored_ids = ratings.filter(F.col("score").isNotNull()).select("employee_id")
    probe_ids = [row.employee_id for row in scored_ids.take(_REVIEW_PROBE_LIMIT)]
    if not probe_ids:
        return False
    if not employees.filter(F.col("employee_id").isin(probe_ids)).isEmpty():
        return True
    return (
        not scored_ids.distinct().join(employees, "employee_id", "left_semi").isEmpty()
    )


def prepare_stored_reviews(
    ratings: DataFrame, employees: DataFrame, labels_only: bool | None = None
) -> DataFrame:
    """Convert the ratings table to scored reviews. Rows for unknown employees are left for a downstream join to drop."""
    if labels_only is None:
        labels_only = not has_scored_reviews(ratings, employees)
    reviews = ratings.select(
        F.col("id").alias("review_id"),
        "employee_id",
        "review_date",
        "performance",
        "score",
    )
    return with_scores(reviews, labels_only)


def parse_raw_ratings(raw_df: DataFrame) -> DataFrame:
    """Parse the four rating fields into typed columns, keeping the original values in ``raw``."""
    require_columns(raw_df.columns, REQUIRED_RATING_COLUMNS, "The ratings data")
    return conform_to_schema(raw_df, REVIEW_CELLS).select(
        *map(read_cell, REVIEW_CELLS.names), F.struct("*").alias("raw")
    )


def prepare_uploaded_reviews(raw_df: DataFrame) -> tuple[DataFrame, int]:
    """Return scored reviews from raw ratings (score column optional) and the count dropped for lacking a valid date.

    Uploads have no key, so each row gets a unique ``line``. This lets a sort split exact duplicates across partitions.
    """
    has_date = F.col("review_date").isNotNull()
    extra_cols = {
        "has_score_cell": ~is_blank(F.col("raw.score")),
        "line": F.monotonically_increasing_id(),
    }
    parsed_df = parse_raw_ratings(raw_df).withColumns(extra_cols).drop("raw")
    parsed_df, metrics = write_scratch_table(
        parsed_df,
        F.count_if(~has_date).alias("undated"),
        F.count_if(has_date & F.col("has_score_cell")).alias("score_cells"),
    )
    reviews = with_scores(
        parsed_df.filter(has_date).drop("has_score_cell"),
        labels_only=not metrics["score_cells"],
    )
    return reviews, metrics["undated"]

"""Streaming jobs for performance reviews."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crewlens.functions.cells import read_cell
from crewlens.operators import integrity
from crewlens.operators.ratings import REQUIRED_RATING_COLUMNS, with_scores
from crewlens.operators.reviews import (
    EXTRA_STATE_SCHEMA,
    build_review_states,
    update_review_states,
    with_review_status,
)
from crewlens.operators.skew import Lookup, salted_join
from crewlens.reports.performance import department_year_scores, department_year_totals
from crewlens.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    MONEY,
    REVIEW_SUMMARY,
    SCORE,
    TEXT,
    schema,
)
from crewlens.sources.scratch import checkpoint_with_metrics
from crewlens.sources.tables import Store, conform_to_schema
from crewlens.sources.versions import Batch
from crewlens.streaming.batches import Feed
from crewlens.streaming.history import EmployeeLog, CompactedEmployeeLog, Touched

_REVIEW = schema(employee_id=TEXT, review_date=DATE, performance=TEXT)
_SUMMARY = schema(schema(employee_id=TEXT), REVIEW_SUMMARY)
_STORED_SUMMARY = schema(_SUMMARY, EXTRA_STATE_SCHEMA, batch=LONG)
_YEAR_TOTALS = schema(
    department=TEXT,
    review_year=INT,
    review_count=LONG,
    scored=LONG,
    hundredths=DOUBLE,
    late_reviews=LONG,
)


class ReviewIngest:
    """Cleans and deduplicates raw ratings into a reviews table, no matter how late a duplicate arrives.

    Batches are deduplicated against the target table itself, which avoids unbounded streaming state.
    """

    REJECTIONS = ("missing_employee_id", "unknown_employee", "missing_review_date")

    def __init__(self, store: Store):
        self.log = EmployeeLog(
            store.table("ingested_reviews", schema(_REVIEW, score=MONEY)),
            ["review_date"],
        )
        self.quarantine = store.table("rejected_review_uploads")

    def follow(self, uploads: Feed, employees: DataFrame) -> StreamingQuery:
        """Ingest ratings that have a review date and match ``employees``, and quarantine the rest."""
        return uploads.start(
            partial(self._apply, employees), required=REQUIRED_RATING_COLUMNS
        )

    def reviews(self) -> DataFrame:
        """Return the distinct reviews ingested so far."""
        return self.log.read()

    def _apply(self, employees: DataFrame, raw_df: DataFrame, batch: Batch) -> None:
        affected = Touched.by(raw_df.select(read_cell("employee_id")))
        review_date = F.col("review_date")
        validated = integrity.validate_ratings(
            raw_df, affected.among(employees), self.REJECTIONS
        )
        date_bounds = F.min(F.unix_date(review_date)).alias("first"), F.max(
            F.unix_date(review_date)
        ).alias("last")
        validated, metrics = checkpoint_with_metrics(validated, *date_bounds)
        self.quarantine.append(integrity.get_rejected_ratings(validated), batch=batch)
        accepted = (
            validated.filter(F.col("outcome") == "loaded")
            .select(self.log.table.schema.names)
            .distinct()
        )

        in_date_range = review_date.between(
            *(F.date_from_unix_date(F.lit(metrics[key])) for key in ("first", "last"))
        )
        join_keys = ["employee_id", "review_date"]
        candidates = self.reviews().filter(affected.condition & in_date_range)
        existing = Lookup.measure(accepted.select(join_keys).distinct()).join(
            candidates, join_keys, "left_semi"
        )
        self.log.merge(accepted.subtract(existing), batch)


class LiveReviewSummary:
    """Incrementally maintains each employee's trend, streak and at-risk flag.

    The history is retained because a backdated review can break a streak. Each batch updates the affected employees'
    totals and re-sorts only the tail of their histories that can still change a trend or streak.
    """

    def __init__(self, store: Store):
        reviews = store.table(
            "review_history", schema(_REVIEW, score=SCORE, review_id=LONG, batch=LONG)
        )
        self.history = EmployeeLog(reviews, ["review_date", "review_id"])
        self.standings = CompactedEmployeeLog(
            store.table("review_standing", _STORED_SUMMARY), ["batch"]
        )

    def follow(self, ratings: Feed, employees: DataFrame) -> StreamingQuery:
        """Ingest ratings for ``employees``, dropping those with unknown employee IDs."""
        return ratings.start(partial(self._apply, employees))

    def summary(self) -> DataFrame:
        """Return the current summary for each reviewed employee."""
        return self.standings.read(columns=[*_SUMMARY.names, "batch"]).drop("batch")

    def _apply(self, employees: DataFrame, ratings: DataFrame, batch: Batch) -> None:
        batch_col = F.lit(batch.number).cast(LONG).alias("batch")
        reviews = ratings.select(
            *_REVIEW.names, "score", F.col("id").alias("review_id"), batch_col
        )
        affected = Touched.by(reviews)
        self.history.merge(
            salted_join(
                reviews, affected.among(employees), ["employee_id"], "left_semi"
            ),
            batch,
        )

        scored = self.history.read().filter(F.col("score").isNotNull())
        was_labels_only = scored.filter(F.col("batch") < batch.number).isEmpty()
        labels_only = was_labels_only and scored.isEmpty()
        history = with_scores(self.history.read(), labels_only)
        if labels_only == was_labels_only:
            history = history.filter(affected.condition)
            new_reviews = history.filter(F.col("batch") == batch.number)
            states = update_review_states(
                self.standings.read(affected), history, new_reviews
            )
        else:
            # The first numeric score changes how unknown labels are scored for every employee, so rebuild all states.
            states = build_review_states(history)
        self.standings.merge(
            conform_to_schema(
                with_review_status(states).select("*", batch_col),
                self.standings.table.schema,
            ),
            batch,
        )


class LiveDepartmentScores:
    """Maintains the mean review score per department and year using running totals."""

    def __init__(self, store: Store):
        self.totals = store.table("department_year_totals", _YEAR_TOTALS)

    def follow(self, ratings: Feed, employees: DataFrame) -> StreamingQuery:
        """Add each batch of ratings to the totals of their employees' departments."""
        return ratings.start(partial(self._apply, employees))

    def scores(self) -> DataFrame:
        """Return the current scores per department and year."""
        return department_year_scores(self.totals.read_or_empty())

    def _apply(self, employees: DataFrame, ratings: DataFrame, batch: Batch) -> None:
        reviews = with_scores(ratings, labels_only=False)
        self.totals.replace(
            department_year_totals(reviews, employees, self.totals.read_or_empty()),
            batch=batch,
        )

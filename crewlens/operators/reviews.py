"""Deltas, trends and streaks over each employee's review history.

A scored review has ``employee_id``, ``review_date``, ``performance`` and a ``score`` of up to two decimals. Same-day
reviews are ordered by ``review_id`` or, if the source has none, by score, label and ``line``.

Most histories are short and fit in one window partition. However, imports assign unmatched reviews to a placeholder
id, which can become a hot key holding a large share of the table. Such a history is split into consecutive chunks.
Each chunk is aggregated to a small state (counts, recent scores, the last streak-breaking review), and the states are
accumulated in order: the final one gives the employee's status, and each earlier one initializes the next chunk.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crewlens.functions.labels import TREND_TOLERANCE, trend_direction
from crewlens.functions.numbers import rounded_ratio, to_minor_units
from crewlens.operators.ranking import get_latest_per_key, union_by_name, top_n
from crewlens.operators.skew import CHUNK_COLUMN, HotKeys, Lookup
from crewlens.schemas import DATE, DOUBLE, EXPORTS, LONG, PERSON, REVIEW_SUMMARY, schema
from crewlens.sources.scratch import checkpoint

EMPLOYEE_DETAIL_COLUMNS = (*PERSON.names, "state")

# State columns that update_review_states needs in addition to the review status columns.
EXTRA_STATE_SCHEMA = schema(
    scored=LONG,
    hundredths=DOUBLE,
    min_score=DOUBLE,
    max_score=DOUBLE,
    settled_before=DATE,
)

# Order-independent state columns, mapped to the aggregate function that merges each one.
_MERGE_AGGREGATES = {
    "review_count": F.sum,
    "scored": F.sum,
    "hundredths": F.sum,
    "min_score": F.min,
    "max_score": F.max,
    "first_review_year": F.min,
    "latest_review_year": F.max,
}

# State columns carried over to the next chunk, with their values before the first review.
_INITIAL_STATE = {
    "review_count": "0L",
    "last_miss": "0L",
    "recent": "cast(array() as array<double>)",
}


@dataclass(frozen=True)
class TrendRules:
    """Window size and thresholds for classifying trends and high or low scores."""

    window: int = 3
    tolerance: float = TREND_TOLERANCE
    high_score: float = 4
    low_score: float = 2
    low_reviews_at_risk: int = 2

    def __post_init__(self) -> None:
        if self.window < 2 or self.tolerance < 0:
            raise ValueError(
                "A trend needs a window of at least two reviews and a slope cut that is not negative"
            )

    @property
    def memory(self) -> int:
        """The lookback size: the number of recent scores that the rules need."""
        return max(self.window, self.low_reviews_at_risk, 2)


def build_review_history(
    reviews: DataFrame,
    employees: DataFrame,
    keep_unknown: bool = False,
    rules: TrendRules = TrendRules(),
) -> DataFrame:
    """Add employee details and running state to each review, so the trend and summary exports can share one sort."""
    return _with_running_state(
        reviews, employees.select(*EMPLOYEE_DETAIL_COLUMNS), keep_unknown, rules
    )


def trends_from_history(history: DataFrame) -> DataFrame:
    """Build trend rows from :func:`build_review_history`, with the change since the prior review as ``yoy_delta``."""
    delta = F.when(
        F.col("employee_id").isNotNull(),
        _score_delta(F.col("score"), F.col("score_1_before")),
    )
    trends = history.withColumns(
        {"review_year": F.year("review_date"), "yoy_delta": delta}
    )
    return trends.select(
        *{"review_id", "line"}.intersection(history.columns),
        *EXPORTS["performance_trends"].names,
    )


def summarize_history(
    history: DataFrame, rules: TrendRules = TrendRules()
) -> DataFrame:
    """Aggregate :func:`build_review_history` output, built with the same rules, into :func:`review_summary` rows.

    If an id has duplicate employee records, each review appears once per record, and the details come from the
    record that sorts last.
    """
    scores = F.array(
        "score", *(f"score_{offset}_before" for offset in range(1, rules.memory))
    )
    latest = F.struct(
        F.col("review_number").alias("review_count"),
        *EMPLOYEE_DETAIL_COLUMNS[1:],
        F.col("performance").alias("latest_performance"),
        "last_miss",
        scores.alias("recent"),
    )
    chunk_ends = history.filter(
        F.col("employee_id").isNotNull() & F.col("piece_totals").isNotNull()
    )
    totals = (
        agg_fn(F.col("piece_totals")[name]).alias(name)
        for name, agg_fn in _MERGE_AGGREGATES.items()
    )
    per_employee = chunk_ends.groupBy("employee_id").agg(
        *totals, F.max(latest).alias("last")
    )
    join_fanout = F.col("review_count") / F.col("last.review_count")
    states = per_employee.withColumns(
        {name: F.col(name) / join_fanout for name in ("scored", "hundredths")}
    )
    summary = with_review_status(
        states.drop("review_count").select("*", "last.*"), rules
    )
    return summary.select(EXPORTS["performance_summary"].names)


def review_trends(
    reviews: DataFrame, employees: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Return each review with employee details and the score change since the previous review."""
    return trends_from_history(build_review_history(reviews, employees, keep_unknown))


def status_history(
    reviews: DataFrame, employees: DataFrame, rules: TrendRules = TrendRules()
) -> DataFrame:
    """Return each employee's trend, streak and at-risk flag as of each of their reviews."""
    history = _with_running_state(
        reviews, employees.select("employee_id"), False, rules
    )
    lag_columns = [f"score_{offset}_before" for offset in range(1, rules.memory)]
    status = _status_columns(
        [F.col(name) for name in ("score", *lag_columns)], F.col("review_number"), rules
    )
    return history.withColumns(status).drop("last_miss", "piece_totals", *lag_columns)


def review_standing(reviews: DataFrame, rules: TrendRules = TrendRules()) -> DataFrame:
    """Compute the latest, mean, min and max score, trend, streak, at-risk flag and review years per reviewed id.

    A null score ends a streak and propagates to the mean and to any slope or delta that includes it.
    """
    return with_review_status(build_review_states(reviews, rules), rules).select(
        "employee_id", *REVIEW_SUMMARY.names, "min_score", "max_score"
    )


def build_review_states(
    reviews: DataFrame, rules: TrendRules = TrendRules()
) -> DataFrame:
    """Aggregate each employee's full review history into one state row."""
    reviews = reviews.filter(F.col("employee_id").isNotNull())
    hot_keys = HotKeys.find(reviews, ["employee_id"])
    states = _aggregate_chunk_states(
        reviews.filter(~hot_keys.is_hot()), ["employee_id"], rules
    )
    if not hot_keys:
        return states
    hot_key_states = _accumulate_chunk_states(
        hot_keys.cut(reviews, review_order(reviews)), hot_keys, rules
    )
    return states.unionByName(
        get_latest_per_key(hot_key_states, ["employee_id"], CHUNK_COLUMN).drop(
            CHUNK_COLUMN
        )
    )


def update_review_states(
    previous_states: DataFrame,
    history: DataFrame,
    new_reviews: DataFrame,
    rules: TrendRules = TrendRules(),
) -> DataFrame:
    """Incrementally update the states of the employees in ``new_reviews``, which ``history`` must already include.

    Totals are merged with ``previous_states``. The other columns need only the reviews from ``settled_before`` on,
    because no later arrival can move an older review into the lookback window or the streak.
    """
    new_totals = new_reviews.groupBy("employee_id").agg(*_total_exprs())
    merge_exprs = (
        agg_fn(name).alias(name) for name, agg_fn in _MERGE_AGGREGATES.items()
    )
    cutoff = F.max("settled_before").alias("cutoff")
    totals = Lookup.measure(
        union_by_name([new_totals, previous_states])
        .groupBy("employee_id")
        .agg(*merge_exprs, cutoff)
    )
    needs_recompute = F.col("cutoff").isNull() | (
        F.col("review_date") >= F.col("cutoff")
    )
    recomputed = build_review_states(
        totals.join(history, ["employee_id"], "left_semi", needs_recompute), rules
    )
    recomputed = recomputed.withColumn(
        "streak", F.col("review_count") - F.col("last_miss")
    ).drop(*_MERGE_AGGREGATES)
    states = recomputed.join(totals.rows, "employee_id").withColumn(
        "last_miss", F.col("review_count") - F.col("streak")
    )
    return states.drop("streak", "cutoff")


def with_review_status(
    states: DataFrame, rules: TrendRules = TrendRules()
) -> DataFrame:
    """Add the reporting columns to each state: latest and mean score, latest delta, trend, streak and at-risk flag."""
    count = F.col("review_count")
    recent_scores = [F.get("recent", offset) for offset in range(rules.memory)]
    return states.withColumns(
        {
            "latest_score": recent_scores[0],
            "avg_score": F.when(
                F.col("scored") == count,
                rounded_ratio(F.col("hundredths"), count, 0) / 100,
            ),
            "yoy_delta_latest": F.when(count == 1, 0.0).otherwise(
                _score_delta(recent_scores[0], recent_scores[1])
            ),
            **_status_columns(recent_scores, count, rules),
        }
    )


def review_summary(
    reviews: DataFrame,
    employees: DataFrame,
    keep_unknown: bool = False,
    rules: TrendRules = TrendRules(),
) -> DataFrame:
    """Join :func:`review_standing` to employee details. ``employees`` must be unique on ``employee_id``."""
    details = employees.select(*EMPLOYEE_DETAIL_COLUMNS)
    joined = review_standing(reviews, rules).join(
        details, "employee_id", "left" if keep_unknown else "inner"
    )
    return joined.select(EXPORTS["performance_summary"].names)


def preview_trends(
    reviews: DataFrame, employees: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the first ``limit`` rows of :func:`review_trends`, ranked, without computing the full result.

    These rows come from the start of at most ``limit`` histories, and each delta needs only the preceding row.
    """
    reviewed_ids = (
        reviews.select("employee_id")
        .distinct()
        .join(employees, "employee_id", "left_semi")
    )
    candidates = reviews.join(
        F.broadcast(reviewed_ids.orderBy("employee_id").limit(limit)), "employee_id"
    )
    previous_score = F.lag("score").over(
        Window.partitionBy("employee_id").orderBy("rank")
    )
    return top_n(candidates, limit, "employee_id", *review_order(reviews)).select(
        "rank",
        "employee_id",
        F.year("review_date").alias("review_year"),
        "performance",
        "score",
        _score_delta(F.col("score"), previous_score).alias("yoy_delta"),
    )


def review_order(reviews: DataFrame, newest_first: bool = False) -> list[Column]:
    """Return the sort expressions for reviews within one employee's history."""
    tie_breakers = (
        ["review_id"]
        if "review_id" in reviews.columns
        else ["score", "performance", "line"]
    )
    direction = F.desc_nulls_first if newest_first else F.asc_nulls_last
    return [direction(name) for name in ("review_date", *tie_breakers)]


def _breaks_streak(rules: TrendRules) -> Column:
    return F.col("score").isNull() | (F.col("score") < rules.high_score)


def _score_delta(score: Column, previous_score: Column) -> Column:
    return (to_minor_units(score, 2) - to_minor_units(previous_score, 2)) / 100


def _slope(scores: list[Column]) -> Column:
    """Compute the least-squares slope of ``scores`` (given newest first) against their chronological position.

    Integer weights avoid accumulated rounding error, so a slope equal to the tolerance is always classified as stable.
    """
    n = len(scores)
    weighted_sum = reduce(
        add,
        (
            to_minor_units(score, 2) * (n - 1 - 2 * offset)
            for offset, score in enumerate(scores)
        ),
    )
    return weighted_sum * 6 / (n * (n * n - 1) * 100) + 0.0


def _status_columns(
    recent_scores: list[Column], review_count: Column, rules: TrendRules
) -> dict[str, Column]:
    slope = F.when(review_count == 1, 0.0)
    for num_scores in range(2, rules.window):
        slope = slope.when(
            review_count == num_scores, _slope(recent_scores[:num_scores])
        )
    slope = slope.otherwise(_slope(recent_scores[: rules.window]))
    all_low = reduce(
        and_,
        (
            score <= rules.low_score
            for score in recent_scores[: rules.low_reviews_at_risk]
        ),
    )
    return {
        "trend_slope": slope,
        "trend_direction": trend_direction(slope, rules.tolerance),
        "high_performer_streak": review_count - F.col("last_miss"),
        "at_risk_flag": F.coalesce(all_low, F.lit(False)),
    }


def _total_exprs(window: WindowSpec | None = None) -> list[Column]:
    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    return [
        apply_window(F.count("*")).alias("review_count"),
        apply_window(F.count("score")).alias("scored"),
        apply_window(F.sum(to_minor_units(F.col("score"), 2))).alias("hundredths"),
        apply_window(F.min("score")).alias("min_score"),
        apply_window(F.max("score")).alias("max_score"),
        F.year(apply_window(F.min("review_date"))).alias("first_review_year"),
        F.year(apply_window(F.max("review_date"))).alias("latest_review_year"),
    ]


def _aggregate_chunk_states(
    reviews: DataFrame, keys: list[str], rules: TrendRules
) -> DataFrame:
    """Group reviews by ``keys`` and aggregate each group into one state row.

    A state holds the totals, the ``recent`` scores (newest first) and ``last_miss``, the row number of the last
    streak-breaking review (0 if none). If ``settled_before`` is set, neither that review nor a recent one predates it.
    """
    offset, count = F.col("back"), F.count("*")
    newest_first = Window.partitionBy(*keys).orderBy(
        *review_order(reviews, newest_first=True)
    )

    def max_if(column: str, condition: Column) -> Column:
        return F.max(F.when(condition, F.col(column)))

    scores = F.array(*(max_if("score", offset == i) for i in range(rules.memory)))
    break_date = max_if("review_date", _breaks_streak(rules))
    lookback_start = max_if("review_date", offset == rules.memory - 1)
    return (
        reviews.withColumn("back", F.row_number().over(newest_first) - 1)
        .groupBy(*keys)
        .agg(
            *_total_exprs(),
            max_if("performance", offset == 0).alias("latest_performance"),
            F.slice(scores, 1, F.least(count, F.lit(rules.memory)).cast("int")).alias(
                "recent"
            ),
            (
                count - F.coalesce(F.min(F.when(_breaks_streak(rules), offset)), count)
            ).alias("last_miss"),
            F.when(break_date < lookback_start, break_date)
            .when(break_date.isNotNull(), lookback_start)
            .alias("settled_before"),
        )
    )


def _accumulate_chunk_states(
    chunks: DataFrame, hot_keys: HotKeys, rules: TrendRules
) -> DataFrame:
    """Compute the cumulative state of a hot key's history up to and including each chunk."""
    window = Window.partitionBy("employee_id").orderBy(CHUNK_COLUMN)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    recent_by_chunk = F.reverse(
        F.collect_list("recent").over(window.rowsBetween(1 - rules.memory, 0))
    )
    prior_count = F.sum("review_count").over(running_window) - F.col("review_count")
    states = _aggregate_chunk_states(
        chunks.repartitionById(hot_keys.pieces, CHUNK_COLUMN),
        ["employee_id", CHUNK_COLUMN],
        rules,
    )
    states = states.withColumn(
        "last_miss",
        F.when(F.col("last_miss") > 0, prior_count + F.col("last_miss")).otherwise(0),
    )
    return states.withColumns(
        {
            **{
                name: agg_fn(name).over(running_window)
                for name, agg_fn in _MERGE_AGGREGATES.items()
            },
            **{
                name: F.max(name).over(running_window)
                for name in ("last_miss", "settled_before")
            },
            "recent": F.slice(F.flatten(recent_by_chunk), 1, rules.memory),
        }
    )


def _split_into_chunks(
    reviews: DataFrame, hot_keys: HotKeys, rules: TrendRules
) -> tuple[DataFrame, DataFrame | None]:
    """Return the reviews with chunk ids, and the initial state of each hot-key chunk as ``seed_*`` columns."""
    if not hot_keys:
        return hot_keys.ordinary(reviews), None
    # Range boundaries are sampled. The first checkpoint avoids a full scan of the reviews for that sample, and the
    # second ensures that both uses below see the same boundaries.
    chunks = checkpoint(
        hot_keys.cut(
            checkpoint(reviews.filter(hot_keys.is_hot())), review_order(reviews)
        )
    )
    window = Window.partitionBy("employee_id").orderBy(CHUNK_COLUMN)
    initial_states = _accumulate_chunk_states(chunks, hot_keys, rules).select(
        "employee_id",
        CHUNK_COLUMN,
        *(
            F.coalesce(F.lag(name).over(window), F.expr(default)).alias(f"seed_{name}")
            for name, default in _INITIAL_STATE.items()
        ),
    )
    return hot_keys.ordinary(reviews).unionByName(chunks), initial_states


def _with_initial_state(df: DataFrame, initial_states: DataFrame | None) -> DataFrame:
    defaults = {
        f"seed_{name}": F.expr(default) for name, default in _INITIAL_STATE.items()
    }
    if initial_states is None:
        return df.withColumns(defaults)
    # Safe to broadcast: there is one row per chunk plus at most one per hot key, and HotKeys bounds both counts.
    joined = df.join(F.broadcast(initial_states), ["employee_id", CHUNK_COLUMN], "left")
    return joined.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )


def _with_running_state(
    reviews: DataFrame, employees: DataFrame, keep_unknown: bool, rules: TrendRules
) -> DataFrame:
    """Add the review number, lagged scores, latest streak break and employee columns to each review.

    The window and the join use the same keys, so the reviews are shuffled once for both. ``piece_totals`` is set
    only on the last review of each chunk.
    """
    hot_keys = HotKeys.find(reviews, ["employee_id"])
    chunk_window = Window.partitionBy("employee_id", CHUNK_COLUMN).orderBy(
        *review_order(reviews)
    )
    row_number = F.col("place")
    running_window = chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    chunks, initial_states = _split_into_chunks(reviews, hot_keys, rules)
    numbered = chunks.withColumn("place", F.row_number().over(chunk_window)).select(
        "*",
        F.max(F.when(_breaks_streak(rules), row_number))
        .over(running_window)
        .alias("miss_in_piece"),
        F.lead(row_number).over(chunk_window).alias("next_place"),
        *(
            F.lag("score", offset).over(chunk_window).alias(f"lag_{offset}")
            for offset in range(1, rules.memory)
        ),
        *_total_exprs(running_window),
    )

    def get_lagged_score(offset: int) -> Column:
        lagged = F.when(row_number > offset, F.col(f"lag_{offset}"))
        return lagged.otherwise(F.get("seed_recent", offset - row_number)).alias(
            f"score_{offset}_before"
        )

    # Join the initial states after the window to avoid shuffling and sorting them with every review.
    prior_count = F.col("seed_review_count")
    history = _with_initial_state(numbered, initial_states).select(
        *reviews.columns,
        CHUNK_COLUMN,
        (prior_count + row_number).alias("review_number"),
        F.coalesce(prior_count + F.col("miss_in_piece"), "seed_last_miss").alias(
            "last_miss"
        ),
        *map(get_lagged_score, range(1, rules.memory)),
        F.when(F.col("next_place").isNull(), F.struct(*_MERGE_AGGREGATES)).alias(
            "piece_totals"
        ),
    )
    how = "left" if keep_unknown else "inner"
    return history.join(
        hot_keys.replicate(employees), ["employee_id", CHUNK_COLUMN], how
    ).drop(CHUNK_COLUMN)

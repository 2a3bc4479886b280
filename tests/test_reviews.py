"""Tests for review history operators against a pure-Python reference and hand-computed results."""

import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from crewlens.errors import MissingColumns
from crewlens.operators.ratings import prepare_stored_reviews, prepare_uploaded_reviews
from crewlens.operators.reviews import (
    TrendRules,
    build_review_states,
    build_review_history,
    review_standing,
    review_summary,
    review_trends,
    status_history,
    summarize_history,
    update_review_states,
    with_review_status,
)
from tests.helpers import create_df, table, collect_sorted

STATUS_COLUMNS = (
    "trend_slope",
    "trend_direction",
    "high_performer_streak",
    "at_risk_flag",
)


def make_reviews(spark, histories):
    """Build a randomly ordered reviews DataFrame from each employee's chronological scores, three reviews per day."""
    rows = [
        (i, employee_id, date(2020, 12, 30) + timedelta(i // 3), f"label {i}", score)
        for employee_id, scores in histories.items()
        for i, score in enumerate(scores)
    ]
    random.Random(0).shuffle(rows)
    return create_df(
        spark,
        "review_id long, employee_id string, review_date date, performance string, score double",
        rows,
    )


def expected_status(scores, rules):
    window_scores = scores[-rules.window :]
    if len(window_scores) == 1 or None in window_scores:
        slope = 0 if len(window_scores) == 1 else None
    else:
        offsets = [
            position - Fraction(len(window_scores) - 1, 2)
            for position in range(len(window_scores))
        ]
        slope = sum(x * Fraction(str(y)) for x, y in zip(offsets, window_scores)) / sum(
            x * x for x in offsets
        )
    exceeds_tolerance = slope is not None and abs(slope) > Fraction(
        str(rules.tolerance)
    )

    def count_trailing_matches(predicate):
        return len(
            list(
                takewhile(
                    lambda score: score is not None and predicate(score),
                    reversed(scores),
                )
            )
        )

    return (
        None if slope is None else float(slope),
        ("Improving" if slope > 0 else "Declining") if exceeds_tolerance else "Stable",
        count_trailing_matches(lambda score: score >= rules.high_score),
        count_trailing_matches(lambda score: score <= rules.low_score)
        >= rules.low_reviews_at_risk,
    )


@pytest.mark.parametrize(
    "rules", [TrendRules(), TrendRules(window=5, high_score=3, low_reviews_at_risk=3)]
)
def test_review_status_matches_reference_for_varied_history_lengths(
    spark, any_scale, rules
):
    rng = random.Random(8)
    histories = {
        f"short {i}": rng.choices([1.0, 2.0, 3.3, 4.0, 5.0, None], k=i % 6 + 1)
        for i in range(30)
    }
    histories["long"] = rng.choices([1.5, 2.0, 3.0, 3.3, 4.0, 4.3, None], k=40)
    histories["long streak"] = [1.0, *[4.5] * 25]
    histories["unbroken"] = [5.0] * 12
    reviews_df = make_reviews(spark, histories)
    employees_df = create_df(spark, "employee_id string", list(zip(histories)))

    history_df = status_history(reviews_df, employees_df, rules).select(
        "employee_id", "review_number", *STATUS_COLUMNS
    )
    assert collect_sorted(history_df) == [
        (employee_id, i + 1, *expected_status(scores[: i + 1], rules))
        for employee_id, scores in sorted(histories.items())
        for i in range(len(scores))
    ]
    status_df = review_standing(reviews_df, rules).select(
        "employee_id", "latest_performance", "min_score", *STATUS_COLUMNS
    )
    assert collect_sorted(status_df) == [
        (
            employee_id,
            f"label {len(scores) - 1}",
            min(filter(None, scores), default=None),
            *expected_status(scores, rules),
        )
        for employee_id, scores in sorted(histories.items())
    ]


def test_incremental_state_update_matches_full_recompute(spark, any_scale):
    rng = random.Random(9)
    reviews_df = make_reviews(
        spark,
        {
            str(n): rng.choices([2.0, 4.0, 4.5, 5.0, 5.0, None], k=n)
            for n in range(1, 25)
        },
    )
    bucket = F.pmod(F.hash("employee_id", "review_id"), F.lit(3))
    existing_df = reviews_df.filter(bucket > 0)
    new_df = reviews_df.filter(bucket == 0)
    previous_states_df = build_review_states(existing_df)
    assert (
        previous_states_df.join(existing_df, "employee_id")
        .filter("review_date < settled_before")
        .count()
        > 0
    )
    updated_df = with_review_status(
        update_review_states(previous_states_df, reviews_df, new_df)
    )
    expected_df = review_standing(reviews_df)
    assert collect_sorted(updated_df.select(expected_df.columns)) == collect_sorted(
        expected_df
    )


def test_review_status_matches_hand_computed_values(spark):
    histories = {
        "a rising": [3.5, 4.8, 4.9],
        "b falling": [5.0, 4.7],
        "c on the tolerance": [3.0, 4.0, 3.3],
        "d single": [2.0],
        "e unscored between": [5.0, None, 5.0],
        "f low twice": [3.0, 2.0, 2.0],
        "g tied mean": [3.12, 3.13],
    }
    status_df = review_standing(make_reviews(spark, histories))
    assert [
        row[1:]
        for row in collect_sorted(
            status_df.select(
                "employee_id", "avg_score", "yoy_delta_latest", *STATUS_COLUMNS
            )
        )
    ] == [
        (4.4, 0.1, 0.7, "Improving", 2, False),
        (4.85, -0.3, -0.3, "Declining", 2, False),
        (3.43, -0.7, 0.15, "Stable", 0, False),
        (2.0, 0.0, 0.0, "Stable", 0, False),
        (None, None, None, "Stable", 1, False),
        (2.33, 0.0, -0.5, "Declining", 0, True),
        (3.12, 0.01, 0.01, "Stable", 0, False),
    ]


@pytest.mark.parametrize(
    ("scored_id", "unknown_label_score"), [("E1", None), ("ghost", 3.0)]
)
def test_unknown_label_defaults_to_neutral_only_if_no_known_employee_has_score(
    spark, scored_id, unknown_label_score
):
    orphan_reviews = [
        {"id": 10 + i, "employee_id": f"ghost {i}", "score": Decimal(1)}
        for i in range(20)
    ]
    target_reviews = [
        {"id": 1, "employee_id": "E1", "performance": "Odd"},
        {"id": 2, "employee_id": "E1", "performance": "Outstanding"},
        {
            "id": 3,
            "employee_id": scored_id,
            "performance": "Poor",
            "score": Decimal("4.5"),
        },
    ]
    employees_df = table(spark, "employees", [{"employee_id": "E1"}])
    reviews_df = prepare_stored_reviews(
        table(spark, "performance_ratings", orphan_reviews + target_reviews),
        employees_df,
    )
    assert collect_sorted(reviews_df.select("review_id", "score"))[:3] == [
        (1, unknown_label_score),
        (2, 5.0),
        (3, 4.5),
    ]


@pytest.mark.parametrize(("score_cell", "expected"), [("N/A", 3.0), ("4/5", None)])
def test_unparseable_score_still_marks_file_as_scored(spark, score_cell, expected):
    ddl = "employee_id string, review_date string, performance string, score string"
    raw_df = create_df(
        spark,
        ddl,
        [("E1", "2024-01-01", "Odd", score_cell), ("E1", "someday", "Good", "4")],
    )
    reviews_df, invalid_date_count = prepare_uploaded_reviews(raw_df)
    assert (collect_sorted(reviews_df.select("score")), invalid_date_count) == (
        [(expected,)],
        1,
    )
    with pytest.raises(MissingColumns, match="review_date"):
        prepare_uploaded_reviews(raw_df.drop("review_date"))


def test_review_trends_keeps_orphan_reviews_only_when_requested(spark, any_scale):
    reviews_df = make_reviews(
        spark, {"E1": [3.0, 4.0], "ghost": [2.0, 1.5], None: [1.0, 5.0] * 10}
    )
    employees_df = table(
        spark, "employees", [{"employee_id": "E1", "first_name": "Ada"}]
    )
    matched_rows = [("E1", "Ada", 1.0), ("E1", "Ada", None)]
    orphan_rows = [
        ("ghost", None, -0.5),
        ("ghost", None, None),
        *[(None, None, None)] * 20,
    ]
    for keep_orphans, expected in [
        (False, matched_rows),
        (True, matched_rows + orphan_rows),
    ]:
        trends_df = review_trends(reviews_df, employees_df, keep_orphans)
        assert (
            collect_sorted(trends_df.select("employee_id", "first_name", "yoy_delta"))
            == expected
        )


def test_summary_requires_only_last_review_of_each_history_segment(spark, any_scale):
    reviews_df = make_reviews(
        spark,
        {"long": [4.0, 1.5, 5.0, 4.25] * 15, "gap": [3.0, None, 2.0], "new": [5.0]},
    )
    employees_df = table(
        spark,
        "employees",
        [{"employee_id": employee_id} for employee_id in ("long", "gap", "new")],
    )
    segment_ends_df = build_review_history(reviews_df, employees_df).dropna(
        subset=["piece_totals"]
    )
    assert segment_ends_df.count() < reviews_df.count() / 2
    assert collect_sorted(summarize_history(segment_ends_df)) == collect_sorted(
        review_summary(reviews_df, employees_df)
    )

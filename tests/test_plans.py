"""Tests for the physical plans of queries over the largest tables."""

import re

import pytest

from crewlens.operators import pay, reviews
from crewlens.queries import risk
from crewlens.queries.snapshot import Snapshot
from tests.helpers import TODAY, get_physical_plan, settings


@pytest.fixture
def data(spark, sample_dir):
    """Yield a snapshot of the sample tables with automatic broadcast joins disabled."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield Snapshot(spark, sample_dir)


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


@pytest.mark.parametrize(
    "operator", [reviews.review_trends, reviews.review_summary, reviews.status_history]
)
def test_review_operators_shuffle_each_input_once_and_prune_notes_column(
    data, operator
):
    result_df = operator(data.reviews, data.employees)
    assert count_shuffles(result_df) == 2
    assert not re.search("notes|Python|SinglePartition", get_physical_plan(result_df))


def test_pay_band_joins_do_not_shuffle(data):
    assert count_shuffles(data.comparison) == 0
    assert (
        count_shuffles(
            pay.match_best_benchmarks(
                data.employees, data.read("salary_benchmarks"), TODAY
            )
        )
        == 0
    )


def test_risk_queries_push_down_filters_and_avoid_global_sort_for_top_n(spark, data):
    watch_list_plan = get_physical_plan(
        risk.high_risk_watch_list(spark, data.store.folder)
    )
    assert (
        "EqualTo(risk_label,High)" in watch_list_plan
        and "IsNull(termdate)" in watch_list_plan
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        risk.top_risk_employees(spark, data.store.folder)
    )

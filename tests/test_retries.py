"""Tests that results and write metrics stay correct when Spark tasks fail and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from crewlens.operators.ranking import number_rows
from crewlens.operators.reviews import review_standing, review_trends
from crewlens.queries.snapshot import Snapshot
from crewlens.sources.database import Database
from crewlens.sources.tables import Store
from tests.helpers import LARGE_SCALE_CONF, assert_same_rows, settings, collect_sorted


def fail_first_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.fixture
def data(spark, awkward_dir):
    with settings(spark, LARGE_SCALE_CONF):
        yield Snapshot(spark, awkward_dir)


def test_split_review_histories_are_correct_after_task_retry(data):
    assert_same_rows(
        review_standing(fail_first_attempt(data.reviews)), review_standing(data.reviews)
    )
    assert_same_rows(
        review_trends(fail_first_attempt(data.reviews), data.employees),
        review_trends(data.reviews, data.employees),
    )


def test_row_numbers_are_correct_after_task_retry(spark):
    numbered = number_rows(
        fail_first_attempt(spark.range(0, 100, numPartitions=4)), "number"
    )
    assert collect_sorted(numbered.rows) == [(i, i + 1) for i in range(100)]


def test_writes_and_metrics_are_correct_after_task_retry(spark):
    df = spark.range(0, 100, numPartitions=4)
    write_result = (
        Store.scratch(spark)
        .table("numbers")
        .replace(fail_first_attempt(df), F.sum("id").alias("total"))
    )
    assert (collect_sorted(write_result.rows), write_result.figures) == (
        collect_sorted(df),
        {"rows": 100, "total": 4950},
    )

    database = Database.scratch(spark)
    database.write("numbers", fail_first_attempt(df))
    assert collect_sorted(database.read("numbers", df.schema, "id")) == collect_sorted(
        df
    )

"""Tests that streaming jobs match batch results across micro-batches and after recovery from a mid-batch failure."""

import os
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from crewlens.errors import MissingColumns, SourceUnavailable
from crewlens.ml import training
from crewlens.ml.features import department_pay, with_features
from crewlens.ml.model import AttritionModel, ModelStore
from crewlens.operators import integrity
from crewlens.queries import streams_sql
from crewlens.queries.snapshot import Snapshot
from crewlens.schemas import LONG, TEXT, schema
from crewlens.sources.scratch import checkpoint, write_scratch_table
from crewlens.sources.tables import Store
from crewlens.sources.versions import Batch
from crewlens.streaming.batches import Feed
from crewlens.streaming.employees import (
    LiveHeadcount,
    alert_below_market,
    score_uploads,
)
from crewlens.streaming.history import EmployeeLog, CompactedEmployeeLog, Touched
from crewlens.streaming.reviews import (
    LiveDepartmentScores,
    LiveReviewSummary,
    ReviewIngest,
)
from crewlens.streaming.wages import LiveWageBands
from tests.awkward_data import write_tables
from tests.helpers import (
    SMALL_FOREST,
    TODAY,
    assert_matches_sql,
    create_df,
    get_physical_plan,
    count_scanned_rows,
    list_scratch_folders,
    stopping_before_commit,
    collect_sorted,
)


@pytest.fixture
def data(spark, awkward_dir):
    return Snapshot(spark, awkward_dir)


@pytest.fixture
def out(spark):
    return Store.scratch(spark)


@pytest.fixture
def run_with_a_stop(data, tmp_path):
    """Return a runner that streams one file per batch, fails before the given commit to ``table_name``, and resumes."""

    def run(feed_name, start_query, table_name, commits=1):
        feed = Feed.of_table(
            data.store, feed_name, str(tmp_path / "progress"), files_per_batch=1
        )
        with pytest.raises(
            StreamingQueryException, match="Stopped"
        ), stopping_before_commit(table_name, after=commits):
            start_query(feed).awaitTermination()
        start_query(feed).awaitTermination()

    return run


def test_employee_upserts_and_headcount_match_batch_after_restart(
    data, out, awkward_dir, run_with_a_stop
):
    job = LiveHeadcount(out)
    run_with_a_stop(
        "employee_uploads",
        lambda feed: job.follow(feed, data.employees),
        "live_employees",
        commits=2,
    )
    assert_matches_sql(
        job.employees(), awkward_dir, streams_sql.STREAM_EMPLOYEE_UPSERTS
    )
    assert_matches_sql(
        job.departments(), awkward_dir, streams_sql.STREAM_DEPARTMENT_HEADCOUNT
    )
    invalid_df = integrity.get_invalid_records(
        integrity.validate_employee_records(data.read("employee_uploads"))
    )
    assert collect_sorted(job.quarantine.read()) == collect_sorted(invalid_df)


def test_below_market_alerts_match_batch_after_restart(
    data, out, awkward_dir, run_with_a_stop
):
    alerts = out.table("alerts")
    run_with_a_stop(
        "employee_uploads",
        lambda feed: alert_below_market(feed, data.bands, alerts),
        "alerts",
        commits=2,
    )
    assert_matches_sql(
        out.read("alerts"), awkward_dir, streams_sql.STREAM_BELOW_MARKET_ALERTS
    )


def test_attrition_scores_match_batch_after_restart(spark, data, out, run_with_a_stop):
    model_store = ModelStore.scratch(spark)
    scores_table = out.table("scores")
    model = training.fit(with_features(data.employees, TODAY), SMALL_FOREST)
    model_store.save(model)
    start_query = partial(
        score_uploads,
        employees=data.employees,
        models=model_store,
        scores=scores_table,
        as_of=TODAY,
    )
    run_with_a_stop("employee_uploads", start_query, "scores", commits=2)
    valid_df = integrity.get_valid_records(
        integrity.validate_employee_records(data.read("employee_uploads"))
    )
    batch_scores_df = model.score(
        with_features(valid_df, TODAY, department_pay(data.employees))
    )
    assert (
        collect_sorted(scores_table.read())
        == collect_sorted(batch_scores_df.select(scores_table.read().columns))
        != []
    )


def test_review_ingest_matches_batch_after_restart(
    data, out, awkward_dir, run_with_a_stop
):
    job = ReviewIngest(out)
    run_with_a_stop(
        "review_uploads",
        lambda feed: job.follow(feed, data.employees),
        "ingested_reviews",
    )
    assert_matches_sql(job.reviews(), awkward_dir, streams_sql.STREAM_REVIEW_INGEST)
    validated_df = integrity.validate_ratings(
        data.read("review_uploads"), data.employees, job.REJECTIONS
    )
    assert collect_sorted(job.quarantine.read()) == collect_sorted(
        integrity.get_rejected_ratings(validated_df)
    )


def test_review_summary_matches_batch_after_restart(
    data, out, awkward_dir, run_with_a_stop, any_scale
):
    job = LiveReviewSummary(out)
    run_with_a_stop(
        "performance_ratings",
        lambda feed: job.follow(feed, data.employees),
        "review_standing",
    )
    assert_matches_sql(
        job.summary(), awkward_dir, streams_sql.STREAM_PERFORMANCE_SUMMARY
    )


def test_department_scores_match_batch_after_restart(
    data, out, awkward_dir, run_with_a_stop
):
    job = LiveDepartmentScores(out)
    run_with_a_stop(
        "performance_ratings",
        lambda feed: job.follow(feed, data.employees),
        "department_year_totals",
    )
    assert_matches_sql(
        job.scores(), awkward_dir, streams_sql.STREAM_YEARLY_DEPARTMENT_SCORES
    )


def test_wage_bands_match_batch_after_restart(data, out, awkward_dir, run_with_a_stop):
    job = LiveWageBands(out)
    run_with_a_stop(
        "wage_responses",
        lambda feed: job.follow(feed, data.read("title_series")),
        "wage_bands",
    )
    assert_matches_sql(job.bands(), awkward_dir, streams_sql.STREAM_WAGE_BANDS)


@pytest.mark.parametrize(
    ("later_score", "unknown_label_score"), [(None, 3.0), (Decimal(5), None)]
)
def test_first_numeric_score_nulls_unknown_label_scores_for_all_employees(
    spark, out, tmp_path, later_score, unknown_label_score
):
    review = {"review_date": date(2024, 1, 1), "performance": "Odd"}
    tables = {
        "employees": [{"employee_id": "early"}, {"employee_id": "later"}],
        "performance_ratings": [
            {**review, "id": 1, "employee_id": "early"},
            {**review, "id": 2, "employee_id": "later", "score": later_score},
        ],
    }
    store = Store(spark, write_tables(tmp_path / "tables", tables, files=2))
    for mtime, file in enumerate(
        sorted(Path(store.folder, "performance_ratings.parquet").iterdir()), 1
    ):
        os.utime(file, (mtime, mtime))
    job = LiveReviewSummary(out)
    feed = Feed.of_table(store, "performance_ratings", str(tmp_path / "progress"), 1)
    job.follow(feed, store.read("employees")).awaitTermination()
    assert collect_sorted(job.summary().select("employee_id", "latest_score"))[0] == (
        "early",
        unknown_label_score,
    )


def test_missing_feed_raises_source_unavailable(out, tmp_path):
    with pytest.raises(SourceUnavailable, match="review_uploads"):
        Feed.of_table(out, "review_uploads", str(tmp_path))


def test_compaction_removes_superseded_rows(spark, out):
    log = CompactedEmployeeLog(
        out.table("latest", schema(employee_id=TEXT, version=LONG)),
        ["version"],
        max_parts=2,
    )
    for batch_id, version in enumerate([1, 5, 3]):
        log.merge(
            create_df(spark, "employee_id string, version long", [("a", version)]),
            Batch("feed", batch_id),
        )
    assert collect_sorted(log.read()) == collect_sorted(log.table.read()) == [("a", 5)]


def test_small_batch_lookup_avoids_full_log_scan(spark, out):
    log = EmployeeLog(out.table("log", schema(employee_id=TEXT, id=LONG)), ["id"])
    log.merge(
        spark.range(400_000).selectExpr("concat('E', id % 50000) AS employee_id", "id"),
        Batch("feed"),
    )
    matched_df = log.read(
        Touched.by(
            create_df(
                spark,
                "employee_id string",
                [("E10",), ("E31234",), ("E9999",), (None,)],
            )
        )
    )
    assert len(matched_df.collect()) == 24
    assert 24 <= count_scanned_rows(matched_df) < 40_000


def test_stream_bounds_part_count_and_cleans_up_scratch_folders(spark, out, tmp_path):
    deletions_df = spark.range(0, 20, 1, 20).selectExpr("string(id % 7) AS employee_id")
    deletions_df.write.parquet(str(tmp_path / "employee_deletions.parquet"))
    feed = Feed.of_table(
        Store(spark, str(tmp_path)), "employee_deletions", str(tmp_path / "progress"), 1
    )
    log = EmployeeLog(out.table("log", schema(employee_id=TEXT)), [], max_parts=4)
    part_counts = []

    def process_batch(batch_df, batch):
        log.merge(
            write_scratch_table(checkpoint(batch_df.select("employee_id")))[0], batch
        )
        part_counts.append(len(log.table.versions.parts()))

    initial_folders = list_scratch_folders(spark)
    feed.start(process_batch).awaitTermination()
    assert (len(part_counts), max(part_counts)) == (20, 4) and list_scratch_folders(
        spark
    ) <= initial_folders
    assert collect_sorted(log.read()) == collect_sorted(deletions_df)


def test_file_with_missing_column_fails_stream_before_updating_employees(
    spark, data, out, tmp_path
):
    landing_path = str(tmp_path / "employee_uploads.parquet")
    uploads_df = data.read("employee_uploads")
    store = Store(spark, str(tmp_path))
    job = LiveHeadcount(out)

    def run_stream(checkpoint_name):
        feed = Feed.of_table(store, "employee_uploads", str(tmp_path / checkpoint_name))
        job.follow(feed, data.employees).awaitTermination()

    uploads_df.limit(3).write.parquet(landing_path)
    run_stream("progress")
    initial_rows = collect_sorted(job.employees())
    uploads_df.drop("salary").write.mode("append").parquet(landing_path)
    with pytest.raises(StreamingQueryException, match="MissingColumns.*salary"):
        run_stream("progress")
    with pytest.raises(MissingColumns, match="salary"):
        run_stream("another job")
    assert collect_sorted(job.employees()) == initial_rows


def test_uploads_are_parsed_once_before_filtering_and_scoring(
    spark, data, out, tmp_path, monkeypatch
):
    model_store = ModelStore.scratch(spark)
    plans = []
    original_score = AttritionModel.score
    model_store.save(
        training.fit(checkpoint(with_features(data.employees, TODAY)), SMALL_FOREST)
    )

    def capture_plan_and_score(model, features):
        plans.append(get_physical_plan(features))
        return original_score(model, features)

    monkeypatch.setattr(AttritionModel, "score", capture_plan_and_score)
    feed = Feed.of_table(data.store, "employee_uploads", str(tmp_path / "progress"))
    score_uploads(
        feed, data.employees, model_store, out.table("scores"), TODAY
    ).awaitTermination()
    assert plans and not any("RLIKE" in plan for plan in plans)
    active_df = data.valid_uploads.filter("termdate is null")
    assert collect_sorted(out.read("scores").select("row_id")) == collect_sorted(
        active_df.select("row_id")
    )

"""Tests for the salary task on a small dataset, and for the error bounds of approximate aggregations."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from crewlens.plans import salary
from crewlens.queries import pay, pay_sql, performance, performance_sql
from crewlens.sources.exports import Exports
from crewlens.sources.tables import Store
from tests.awkward_data import write_tables
from tests.helpers import TODAY, read_csv_records, run_sql, table, collect_sorted


def make_api_response(response_id, *entries, status="REQUEST_SUCCEEDED", day=1):
    series = [{"seriesID": series_id, "data": data} for series_id, data in entries]
    body = json.dumps({"status": status, "Results": {"series": series}})
    return {
        "response_id": response_id,
        "fetched_at": datetime(2026, 1, day),
        "body": body,
    }


@pytest.fixture
def firm(spark, tmp_path):
    salaries = {
        "Analyst": [1000],
        "Cook": [90, 111],
        "Clerk": [10, 20, 30, 45],
        "clerk ": [25],
        "Rare": [5, 6],
    }
    salaries[None] = [1]
    employees = [
        (title, amount) for title, amounts in salaries.items() for amount in amounts
    ]
    tables = {
        "employees": [
            {"employee_id": str(i), "job_title": t, "salary": Decimal(s)}
            for i, (t, s) in enumerate(employees)
        ],
        "title_series": [
            {"job_title": "Analyst", "series_id": "A"},
            {"job_title": "Cook", "series_id": "C"},
        ],
        "static_pay_bands": [
            {"job_title": title, "band_low": 50, "band_mid": 100, "band_high": 150}
            for title in ("Analyst", "Cook")
        ],
        "wage_responses": [
            make_api_response(1, ("A", [{"value": "1,200"}]), ("C", [{"value": "-"}]))
        ],
    }
    return Store(spark, write_tables(tmp_path / "tables", tables))


def test_export_uses_highest_priority_band_and_reports_unbanded_titles(spark, firm):
    exports = Exports.scratch(spark)
    write_results = salary.export_salaries(firm.read("employees"), firm, exports, TODAY)
    assert collect_sorted(exports.read("salary_benchmark")) == [
        ("Analyst", 840, 1200, 1680, "BLS OES", TODAY),
        ("Clerk", 18, 25, 34, "internal_quartiles", TODAY),
        ("Cook", 50, 100, 150, "static", TODAY),
    ]
    assert sorted(read_csv_records(exports.path("unbanded_titles"))) == [
        ["Rare", "2"],
        ["clerk ", "1"],
    ]
    assert write_results["salary_comparison"].figures == {
        "rows": 11,
        "below_market": 3,
        "at_market": 2,
        "above_market": 3,
        "unknown_band": 3,
        "mean_gap_pct": pytest.approx((-16.7 - 10 + 11 - 60 - 20 + 20 + 80 + 0) / 8),
    }


def test_falls_back_to_static_band_when_wage_service_is_disabled(firm):
    bands_df = salary.build_title_bands(
        firm.read("employees"), firm, use_wage_service=False
    )
    assert bands_df.filter("job_title = 'Analyst'").first().source == "static"


def test_wage_ingest_keeps_latest_entry_and_counts_invalid_responses(spark, caplog):
    # The invalid responses are synthetic.
    response_to_corrupt = make_api_response(6, ("late", [{"value": "9"}]), day=9)
    responses = [
        make_api_response(
            1, ("late", [{"value": "2"}]), ("withheld", [{"value": "5"}]), day=2
        ),
        make_api_response(
            2,
            ("late", [{"value": "1"}]),
            ("twice", [{"value": "3"}]),
            ("twice", [{"value": "4"}, {"value": "8"}]),
        ),
        make_api_response(
            3, ("withheld", [{"value": "-"}]), ("absent", [{}]), ("late", []), day=3
        ),
        make_api_response(
            4, ("late", [{"value": "7"}]), status="REQUEST_FAILED", day=9
        ),
        {**response_to_corrupt, "response_id": 5, "body": None},
        {**response_to_corrupt, "body": response_to_corrupt["body"][:-1]},
    ]
    with caplog.at_level("INFO", "crewlens"):
        wages_df = salary.ingest_wage_responses(
            table(spark, "wage_responses", responses)
        )
    actual = collect_sorted(wages_df.select("series_id", "wage", "entry_count"))
    assert actual == [
        ("absent", 0, 1),
        ("late", 2, 2),
        ("twice", 4, 2),
        ("withheld", None, 2),
    ]
    assert "'failed': 1, 'malformed': 2" in caplog.text


def test_approx_quartile_rank_error_is_within_one_percent(spark, sample_dir):
    salaries = dict(collect_sorted(run_sql(sample_dir, pay_sql.SALARIES_PER_TITLE)))
    actual = collect_sorted(pay.approx_title_pay_quartiles(spark, sample_dir))
    assert {title: count for title, count, *_ in actual} == {
        title: len(amounts) for title, amounts in salaries.items()
    }
    for title, count, *estimates in actual:
        for quantile, estimate in zip((0.25, 0.5, 0.75), estimates):
            assert (
                sum(amount < estimate for amount in salaries[title])
                <= (quantile + 0.01) * count + 1
            )
            assert (
                sum(amount <= estimate for amount in salaries[title])
                >= (quantile - 0.01) * count - 1
            )


def test_approx_headcount_omits_grand_total_for_empty_input(spark, empty_dir):
    assert performance.approx_reviewed_headcount(spark, empty_dir).isEmpty()


def test_approx_headcount_error_is_within_five_percent(spark, sample_dir):
    expected = collect_sorted(
        run_sql(sample_dir, performance_sql.EXACT_REVIEWED_HEADCOUNT)
    )
    actual = collect_sorted(performance.approx_reviewed_headcount(spark, sample_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )

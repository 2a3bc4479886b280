"""Tests for roster, change history and feature drift reports, using synthetic employees and hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from crewlens.ml.drift import feature_drift
from crewlens.ml.features import FeatureSet
from crewlens.queries import records
from crewlens.schemas import EMPLOYEE_RECORD
from tests.awkward_data import write_tables
from tests.helpers import create_df, collect_sorted


def day(day_of_month):
    return datetime(2026, 1, day_of_month)


def make_roster(file_name, content, landed=1):
    return {"file_name": file_name, "landed_at": day(landed), "content": content}


def employee_columns_except(*excluded_columns):
    return sorted(set(EMPLOYEE_RECORD.names) - set(excluded_columns))


def test_roster_report_lists_row_and_header_errors_per_file(spark, tmp_path):
    rosters = [
        make_roster(
            "a",
            '\ufeff\r\nEmp ID,Employee ID, CITY ,Badge,,badge\n1,1,"x,\ny",r,,r\r\n\nshort\n1,2,3,4,5,6,7',
        ),
        make_roster("b", ""),
        make_roster(
            "c", ",".join([*EMPLOYEE_RECORD.names, "Performance Rating"]) + "\n"
        ),
    ]
    assert collect_sorted(
        records.roster_file_report(
            spark, write_tables(tmp_path, {"employee_files": rosters})
        )
    ) == [
        (
            "a",
            3,
            1,
            1,
            employee_columns_except("employee_id", "city"),
            ["", "badge"],
            ["badge", "employee_id"],
        ),
        ("b", 0, 0, 0, employee_columns_except(), [], []),
        ("c", 0, 0, 0, [], [], []),
    ]


def test_reconciliation_compares_latest_roster_record_with_stored_row(spark, tmp_path):
    tables = {
        "employees": [
            {
                "employee_id": "changed",
                "city": "Alby",
                "state": "",
                "salary": Decimal(5),
            },
            {"employee_id": "gone"},
            {"employee_id": "same", "city": "Bree", "salary": Decimal(7)},
        ],
        "employee_files": [
            make_roster("z", "Employee ID,City\nsame,Old\nN/A,Nowhere\n"),
            make_roster(
                "a", "Employee ID,City\nsame,Older\nchanged,alby\nnew,Cove\n", landed=2
            ),
            make_roster(
                "b", "Salary,Emp ID,City\n1,same,Bree\n7.00, same ,Bree\n", landed=2
            ),
        ],
    }
    assert collect_sorted(
        records.roster_reconciliation(spark, write_tables(tmp_path, tables))
    ) == [
        ("changed", "changed", 1, "a", ["city", "salary", "state"]),
        ("gone", "only_stored", 0, None, []),
        ("new", "only_in_files", 1, "a", []),
        ("same", "same", 4, "b", []),
    ]


@pytest.mark.parametrize(
    "query", [records.roster_file_report, records.roster_reconciliation]
)
def test_roster_queries_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_change_history_drops_consecutive_duplicates_and_keeps_reverted_values(
    spark, tmp_path, any_scale
):
    employee = {"employee_id": "a", "first_name": "A", "last_name": "B"}
    salaries = [
        (1, "10"),
        (2, "99"),
        (2, "20"),
        *((n, "20.00") for n in range(3, 25)),
        (26, "10"),
        (25, "30"),
    ]
    uploads = [
        {
            **employee,
            "row_id": row_id,
            "exported_at": day(export_day),
            "hiredate": "2020-01-01",
            "salary": salary,
        }
        for row_id, (export_day, salary) in enumerate(salaries)
    ]
    stored_record = {**employee, "hiredate": date(2020, 1, 1), "salary": Decimal(10)}
    data_dir = write_tables(
        tmp_path, {"employees": [stored_record], "employee_uploads": uploads}
    )
    columns = (
        "version",
        "salary",
        "valid_from",
        "valid_to",
        "is_current",
        "source_row_id",
        "changed_columns",
    )
    assert collect_sorted(
        records.employee_change_history(spark, data_dir).select(*columns)
    ) == [
        (1, 10, None, day(2), False, None, []),
        (2, 20, day(2), day(25), False, 2, ["salary"]),
        (3, 30, day(25), day(26), False, 26, ["salary"]),
        (4, 10, day(26), None, True, 25, ["salary"]),
    ]


def test_flags_implausible_dates_and_salaries(spark, tmp_path):
    cook_salaries = ["19.99", "20", "100", "500", "500.01", "0"]
    employees = [
        {"employee_id": salary, "job_title": "Cook", "salary": Decimal(salary)}
        for salary in cook_salaries
    ]
    reversed_dates = {"hiredate": date(2020, 1, 2), "termdate": date(2020, 1, 1)}
    employees += [
        {"employee_id": "lone", "job_title": "cook", "salary": Decimal(5000)},
        {
            "employee_id": "old",
            "birthdate": date(1901, 1, 1),
            "hiredate": date(2030, 1, 1),
        },
        {"employee_id": "unborn", "birthdate": date(2027, 1, 1), **reversed_dates},
    ]
    flagged_df = records.implausible_employee_records(
        spark, write_tables(tmp_path, {"employees": employees})
    )
    assert collect_sorted(
        flagged_df.select("employee_id", "typical_salary", "findings")
    ) == [
        ("0", 100, ["salary_not_positive"]),
        ("19.99", 100, ["salary_too_low"]),
        ("500.01", 100, ["salary_too_high"]),
        ("lone", 300, ["salary_too_high"]),
        ("old", 300, ["too_old"]),
        ("unborn", 300, ["exit_before_hire", "future_birth", "hired_before_birth"]),
    ]


def test_measures_drift_for_numeric_and_categorical_features(spark):
    ddl = "age double, salary double, city string"
    baseline_df = create_df(
        spark,
        ddl,
        [(20, None, "A"), (30, None, "A"), (40, None, None), (None, None, "Unknown")],
    )
    current_df = create_df(
        spark, ddl, [(10, 1, "A"), (40, 1, "a"), (50, 1, None), (50, None, "A")]
    )
    assert collect_sorted(
        feature_drift(baseline_df, current_df, FeatureSet(("age", "salary"), ("city",)))
    ) == [
        ("age", 1, 0, 0.5, 3),
        ("city", 1, 1, 0.25, 1),
        ("salary", 4, 1, None, None),
    ]

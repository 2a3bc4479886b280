"""Edge-case test data for a small company. All records, including the invalid ones, are synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from crewlens.schemas import EMPLOYEE_RECORD, TABLES

PLACEHOLDER_ID = "P0"
IDS = [
    PLACEHOLDER_ID,
    "007",
    "7",
    "a",
    "A",
    "a ",
    "",
    "NA",
    "é1",
    "😀",
    "ｚ",
    *(f"E{n:03d}" for n in range(110)),
]
NAMES = [
    "Ada",
    "Null",
    "NA",
    "",
    " Bo ",
    'Cy "C"',
    "D,e",
    "F\\",
    "G\nH",
    "I\r\nJ",
    "K\rL",
    "#M",
    "ナオ",
    "x" * 100,
]
TITLES = [
    "Clerk",
    "Clerk",
    "Clerk",
    "clerk",
    " Clerk\t",
    "Élan",
    "ÉLAN",
    "Fitter",
    "Zero",
    "Giant",
    "Paid",
    "",
    None,
]
DEPARTMENTS = [
    "Ops",
    "Ops",
    "Ops",
    "ops",
    "Ops ",
    "R,D",
    "",
    "Unknown",
    "😀",
    "ｚ",
    "a",
    "b",
    None,
]
STATES = ["New York", "new york", "Ohio", "", None]
LABELS = [
    "Excellent",
    "Good",
    "Good",
    "Satisfactory",
    "Needs Improvement",
    "Poor",
    "good",
    " Good",
    "",
    "Odd",
]
SALARIES = [
    "0",
    "-4100",
    "10",
    "20.50",
    "45",
    "90000",
    "89950",
    "110050",
    "112250",
    "87750",
    "9999999999.99",
    None,
]
SCORES = [
    "1",
    "2",
    "2.01",
    "3",
    "3.15",
    "3.3",
    "3.99",
    "4",
    "4.3",
    "5",
    "5",
    "-1",
    "99.99",
    None,
    None,
]
DAYS = [
    date(2000, 2, 29),
    date(2016, 4, 4),
    date(2020, 2, 29),
    date(2021, 2, 28),
    date(2021, 3, 1),
    date(2023, 12, 31),
    date(2024, 4, 4),
    date(2024, 4, 5),
    date(2025, 4, 4),
    date(2026, 3, 31),
    date(2026, 4, 4),
    date(2028, 5, 1),
]
DATE_STRINGS = [
    "2020-02-29",
    "2021-03-01",
    "03/01/2021",
    "2021-03-01 23:59:59",
    "\t2019-07-04\xa0",
    "0001-01-01",
]
INVALID_DATE_STRINGS = [
    "2021-02-29",
    "0000-01-01",
    "2021-3-1",
    "13/01/2021",
    "2021-03-01 25:00:00",
    " ",
    " NA",
    "N/A",
    None,
]
NUMBER_STRINGS = [
    "4",
    "4.00",
    " 2\t",
    "1.995",
    "-0.004",
    "99.995",
    "450",
    "52400",
    "87750",
    "9999999999.994",
]
INVALID_NUMBER_STRINGS = [
    "9999999999.995",
    "3,5",
    "$52,400",
    "1e3",
    "+4",
    ".5",
    "5.",
    "٤",
    "NaN",
    "",
    None,
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table. The placeholder ID is a hot key with about a third of the reviews and uploads."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_employee_id() -> str:
        return (
            PLACEHOLDER_ID
            if rng.random() < 0.33
            else pick([*IDS[:90], "ghost", "E000 "])
        )

    def random_raw_id() -> str | None:
        return pick(
            [random_employee_id()] * 8
            + [
                f" {random_employee_id()}\xa0",
                f"N{rng.randrange(9)}",
                "i" * 21,
                " ",
                None,
            ]
        )

    def random_timestamp() -> datetime:
        return datetime(2025, 12, 31, 23, 59, 59) + timedelta(seconds=rng.randrange(4))

    def random_decimal(choices: list[str | None]) -> Decimal | None:
        text = pick(choices)
        return None if text is None else Decimal(text)

    def random_attributes() -> dict:
        return {
            "first_name": pick(NAMES),
            "last_name": pick(NAMES),
            "gender": pick(["F", "M", "f", "", None]),
            "department": pick(DEPARTMENTS),
            "job_title": pick([*TITLES, f"One-off {rng.randrange(40)}"]),
            "state": pick(STATES),
            "city": pick(["Alby", "Bree", "Unknown", None]),
            "education_level": pick(["School", "Degree", None]),
        }

    def random_raw_record() -> dict:
        return {
            **random_attributes(),
            "employee_id": random_raw_id(),
            "gender": pick(["F", "M", "null", "😀" * 10, "x" * 11]),
            "city": pick(["Alby", "Elsewhere", "None"]),
            "birthdate": pick(DATE_STRINGS + INVALID_DATE_STRINGS),
            "hiredate": pick(DATE_STRINGS * 8 + INVALID_DATE_STRINGS),
            "termdate": pick(DATE_STRINGS + INVALID_DATE_STRINGS),
            "salary": pick(NUMBER_STRINGS * 3 + INVALID_NUMBER_STRINGS),
        }

    def random_response() -> str | None:
        values = [
            {"value": v} for v in ("61,235", "100,000", "15", "0", "-", "-5", None)
        ] + [{}]
        series = [
            {
                "seriesID": pick([f"S{rng.randrange(9)}"] * 9 + [None]),
                "data": rng.sample(values, rng.randrange(3)),
            }
            for _ in range(rng.randrange(6))
        ]
        series.append({"seriesID": "paid", "data": [{"value": "100,005"}]})
        status = pick(
            ["REQUEST_SUCCEEDED"] * 4 + ["REQUEST_FAILED", "request_succeeded"]
        )
        body = json.dumps({"status": status, "Results": {"series": series}})
        malformed = [
            body[:-1],
            body + " x",
            f"[{body}]",
            body.replace('"', "'"),
            "<html>",
            "",
            None,
        ]
        return pick([body] * 12 + malformed)

    def random_roster_csv() -> str:
        columns = rng.sample(EMPLOYEE_RECORD.names, rng.choice([11, 13, 13]))
        buffer = io.StringIO()
        writer = csv.writer(buffer, quoting=pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        writer.writerow(
            pick([name, f" {name.replace('_', ' ').upper()} "]) for name in columns
        )
        for record in (random_raw_record() for _ in range(rng.randrange(30))):
            writer.writerow(
                [*(record[name] for name in columns), "surplus"][
                    : pick([5, 13, 13, 14])
                ]
            )
        return pick(["", "\ufeff"]) + buffer.getvalue()

    employees = [
        {
            **random_attributes(),
            "employee_id": key,
            "birthdate": pick(
                [*DAYS, date(1901, 1, 1), date(1971, 4, 4), date(1991, 4, 20), None]
            ),
            "hiredate": pick(DAYS),
            "termdate": pick(DAYS + [None] * 24),
            "salary": random_decimal(SALARIES),
            "created_at": pick([random_timestamp(), None]),
            "updated_at": pick([random_timestamp(), None]),
        }
        for key in IDS
    ]
    unchanged_records = [
        {
            name: None if employee[name] is None else str(employee[name])
            for name in EMPLOYEE_RECORD.names
        }
        for employee in employees[90:]
    ]
    return {
        "employees": employees,
        "performance_ratings": [
            {
                "id": key,
                "employee_id": random_employee_id(),
                "review_date": pick(DAYS),
                "performance": pick([*LABELS, "p" * 51]),
                "score": random_decimal(SCORES),
                "reviewer": pick(
                    [random_employee_id(), random_employee_id(), "the boss", None]
                ),
                "created_at": pick([random_timestamp(), None]),
            }
            for key in [2**63 - 1, -(2**63), *rng.sample(range(-500, 3000), 500)]
        ],
        "attrition_risk": [
            {
                "employee_id": key,
                "risk_score": random_decimal(
                    ["0", "0.3499", "0.35", "0.5", "0.5001", "0.65", "1", "1.2", "-0.1"]
                ),
                "risk_label": pick(["High", "High", "Low", "high", "High ", "?"]),
                "top_factor_1": pick(["Age", "age", "", None]),
                "model_version": (
                    "lonely"
                    if key == "7"
                    else pick(["v1", "v1", "V1", "", "m" * 21, None])
                ),
            }
            for key in [*IDS[:100], "ghost"]
        ],
        "salary_benchmarks": [
            {
                "id": key,
                "job_title": pick(TITLES[:-1]),
                "state": pick(STATES + [None]),
                "benchmark_mid": random_decimal(
                    ["100000", "100000", "80", "-5", "0", None]
                ),
                "as_of_date": pick(DAYS[-4:]),
            }
            for key in range(30)
        ],
        "employee_files": [
            {
                "file_name": f"site {n}.csv",
                "landed_at": random_timestamp(),
                "content": content,
            }
            for n, content in enumerate(
                ["", "\n", "Emp ID\n", *(random_roster_csv() for _ in range(9))]
            )
        ],
        "employee_uploads": [
            {**record, "row_id": n, "exported_at": random_timestamp()}
            for n, record in enumerate(
                [*(random_raw_record() for _ in range(300)), *unchanged_records]
            )
        ],
        "review_uploads": [
            {
                "employee_id": random_raw_id(),
                "review_date": pick(DATE_STRINGS * 6 + INVALID_DATE_STRINGS),
                "performance": pick([*LABELS, "p" * 51, "None"]),
                "score": pick(NUMBER_STRINGS[:7] * 2 + INVALID_NUMBER_STRINGS),
                "received_at": random_timestamp(),
            }
            for _ in range(200)
        ]
        * 2,
        "employee_deletions": [
            {"employee_id": key, "requested_at": random_timestamp()}
            for key in ["a", "a", "E001", "e002", "nobody", None]
        ],
        "wage_responses": [
            {
                "response_id": n,
                "fetched_at": random_timestamp(),
                "body": random_response(),
            }
            for n in range(40)
        ],
        "title_series": [
            {"job_title": title, "series_id": series, "occupation": "Work"}
            for title, series in [
                ("Paid", "paid"),
                *((f"One-off {n}", f"S{n % 11}") for n in range(30)),
            ]
        ],
        "static_pay_bands": [
            {
                "job_title": title,
                "band_low": mid // 2,
                "band_mid": mid,
                "band_high": mid * 2,
            }
            for title, mid in [
                ("Fitter", 100000),
                ("Paid", 1),
                ("Zero", 0),
                ("Giant", 10**10),
                ("Nobody", 5),
            ]
        ],
    }


def write_tables(folder: Path, tables: dict[str, list[dict]], files: int = 3) -> str:
    """Write each declared table as a directory of Parquet files. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLES.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(files):
            arrow_table = pa.Table.from_pylist(
                tables.get(name, [])[part::files], to_arrow_schema(schema)
            )
            pq.write_table(
                arrow_table, folder / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(folder)

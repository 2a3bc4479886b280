"""Tests for CSV reading, writing and exports. All malformed files are synthetic."""

import csv
import io
import random
import re
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.sql import functions as F

from crewlens.errors import MissingColumns, SourceUnavailable
from crewlens.schemas import EXPORTS, LONG, TEXT, schema, text_schema
from crewlens.session import get_parallelism
from crewlens.sources.csv import (
    BYTE_ORDER_MARK,
    read_csv,
    read_written_csv,
    split_records,
    write_csv,
)
from crewlens.sources.exports import Exports
from tests.helpers import (
    Stopped,
    read_csv_records,
    create_df,
    get_physical_plan,
    settings,
    stopping_before_commit,
    collect_sorted,
)

EDGE_CASE_TEXTS = [
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    '\\"',
    "l1\nl2",
    "l1\r\nl2",
    "cr\r",
    " pad ",
    "",
    "#x",
    "N/A",
    "ナオ😀",
]
EDGE_CASE_TEXTS += ["\uffff", '\n"\n\n,"']


@pytest.fixture(params=["whole", "in blocks"])
def any_split(request, spark):
    """Run a test twice: with each file read by a single task, and with input splits of a few bytes."""
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "23",
        "spark.sql.files.maxPartitionNum": "6",
    }
    with settings(spark, small_split_conf if request.param == "in blocks" else {}):
        yield


def make_random_csv_files():
    """Return random CSV contents with mixed line endings, and columns a, b and c as parsed by csv.DictReader."""
    rng = random.Random(3)
    documents = []
    expected = []
    for _ in range(60):
        header = rng.sample(["a", "b", "c", "other"], rng.randint(2, 4))
        records = [
            rng.choices(EDGE_CASE_TEXTS, k=rng.randint(1, 5))
            for _ in range(rng.randrange(8))
        ]
        buffer = io.StringIO()
        for record in [header, *records]:
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            line_ending = rng.choice(["\n", "\r\n", "\r\n\r\n"])
            csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerow(
                record
            )
        content = buffer.getvalue().removesuffix(rng.choice(["", line_ending]))
        documents.append(rng.choice(["", "\n", BYTE_ORDER_MARK]) + content)
        expected += [
            tuple(map(row.get, "abc"))
            for row in csv.DictReader(io.StringIO(content, newline=""))
        ]
    return documents, expected


def test_round_trip_preserves_edge_case_strings(spark, tmp_path):
    df = create_df(
        spark,
        "text string, n long",
        [(text, n) for n, text in enumerate([*EDGE_CASE_TEXTS, None])],
    )
    write_csv(df, str(tmp_path / "out"))
    assert collect_sorted(
        read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == collect_sorted(df)
    assert collect_sorted(
        read_written_csv(spark, str(tmp_path / "out"), df.schema)
    ) == collect_sorted(df)
    assert [text for text, _ in read_csv_records(tmp_path / "out")] == [
        *EDGE_CASE_TEXTS,
        "",
    ]


def test_resolves_header_variants_to_schema_columns(spark, tmp_path):
    path = tmp_path / "staff.csv"
    path.write_text(
        f"{BYTE_ORDER_MARK}Badge, FIRST NAME ,Emp ID,JobTitle,EmployeeID\nred,Ada,007,Clerk,ignored\n"
    )
    read_schema = text_schema("employee_id", "first_name", "job_title", "city")
    assert collect_sorted(read_csv(spark, str(path), read_schema)) == [
        ("007", "Ada", "Clerk", None)
    ]
    with pytest.raises(MissingColumns, match="city"):
        read_csv(spark, str(path), read_schema, required=["city"])


def test_handles_headers_and_line_endings_per_file(spark, tmp_path, any_split):
    contents = {
        "site 1.csv": f'{BYTE_ORDER_MARK}Emp ID,City\r\n1,Alby\r\n\r\n2,"B,""r""\nee"\r\n',
        "site [2].csv": "\nCity,Badge,employee_id\nCove,red,3,surplus\nDale\n",
        "site 3.csv": "City,Badge,employee_id\nE,,4",
        "mixed endings.csv": "Employee ID,City\r\n5,x\n6,y\n7,z\r\n",
        "windows records.csv": 'Employee ID,City\n8,x\r\n9,"a\r\nb"\r\n',
        "repeated header.csv": "Employee ID,City,Salary,City\nA,left,1,right\n",
        "stray quote.csv": 'Employee ID,City\nB,5 "inch\nC,next\rD,"old\rMac"\r',
        "never closed.csv": 'Employee ID,City\nE,"open\nF,after\n',
        "header only.csv": "Employee ID,City\n",
        "empty.csv": "",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    paths = [str(tmp_path / name) for name in contents]
    assert collect_sorted(
        read_csv(
            spark, paths, text_schema("employee_id", "city"), ["city"], strict=False
        )
    ) == [
        *[
            ("1", "Alby"),
            ("2", 'B,"r"\nee'),
            ("3", "Cove"),
            ("4", "E"),
            ("5", "x"),
            ("6", "y"),
            ("7", "z"),
        ],
        *[
            ("8", "x"),
            ("9", "a\r\nb"),
            ("A", "left"),
            ("B", '5 "inch'),
            ("C", "next"),
            ("D", "old\rMac"),
        ],
        *[("E", '"open'), ("F", "after"), (None, "Dale")],
    ]


def test_large_file_is_read_and_cast_in_parallel(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "n,note\n" + "".join(f"{n},note {n}\n" for n in range(20_000))
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(spark, small_split_conf):
        df = read_csv(spark, str(tmp_path), schema(n=LONG))
        partition_stats = (
            df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.sum("n")).collect()
        )
    assert max(count for _, count, _ in partition_stats) < 12_000
    assert sum(total for _, _, total in partition_stats) == sum(range(20_000))


def test_reassembles_multiline_records_without_per_file_window(spark, tmp_path):
    notes = [f"first {n}\nsecond, {n}" for n in range(2000)]
    notes[700] = "a note that covers many blocks\n" * 1000
    (tmp_path / "notes.csv").write_text(
        "n,note\n" + "".join(f'{n},"{note}"\n' for n, note in enumerate(notes))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = read_csv(spark, str(tmp_path), schema(n=LONG, note=TEXT))
        assert not re.search(
            r"windowspecdefinition\(file#\w+, block#\w+ DESC", get_physical_plan(df)
        )
        assert collect_sorted(df) == list(enumerate(notes))


def test_skips_reassembly_without_multiline_fields(spark, tmp_path):
    (tmp_path / "names.csv").write_text('n,name\n1,"Doe, Jo"\n')
    df = read_csv(spark, str(tmp_path), schema(n=LONG, name=TEXT))
    assert "collect_list" not in get_physical_plan(df)
    assert collect_sorted(df) == [(1, "Doe, Jo")]


def test_missing_file_raises(spark, tmp_path):
    with pytest.raises(SourceUnavailable):
        read_csv(spark, str(tmp_path / "absent.csv"), text_schema("a"))


def test_split_records_matches_stdlib(spark):
    documents, expected = make_random_csv_files()
    actual_df = split_records(
        create_df(spark, "content string", list(zip(documents))), ["a", "b", "c"]
    ).drop("record_no")
    assert sorted(collect_sorted(actual_df), key=repr) == sorted(expected, key=repr)


def test_read_csv_matches_stdlib(spark, tmp_path, any_split):
    documents, expected = make_random_csv_files()
    for i, content in enumerate(documents):
        (tmp_path / f"{i}.csv").write_bytes(content.encode())
    actual_df = read_csv(
        spark, str(tmp_path), text_schema("a", "b", "c"), strict=False
    ).fillna("")
    assert collect_sorted(actual_df) == sorted(
        tuple(cell or "" for cell in row) for row in expected
    )


def test_malformed_files_do_not_affect_other_files(spark):
    long_cell = 'x""' * 50_000
    contents = [
        "",
        "a,b\n",
        "a,A,b\n1,2,3",
        'a,b\n5 "inch,y\nnext,z',
        f'a,b\n"{long_cell}",long',
        'b\n"never closed\n',
    ]
    actual = collect_sorted(
        split_records(
            create_df(spark, "content string", list(zip(contents))), ["a", "b"]
        ).drop("record_no")
    )
    assert actual[:4] == [
        ("1", "3"),
        ('5 "inch', "y"),
        ("next", "z"),
        ('x"' * 50_000, "long"),
    ]


def test_sorted_export_overwrites_previous_export(spark, tmp_path, any_scale):
    exports = Exports(spark, str(tmp_path))
    exports.write("numbers", spark.range(500))
    result = exports.write(
        "numbers", spark.range(100), F.sum("id").alias("total"), order=[F.desc("id")]
    )
    assert result.figures == {"rows": 100, "total": 4950}
    assert read_csv_records(exports.path("numbers")) == [
        [str(n)] for n in range(99, -1, -1)
    ]


def test_external_readers_see_only_latest_committed_version(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS published")
    exports = Exports(spark, str(tmp_path), "published")
    manifest_path = tmp_path / Exports.address("numbers")

    def read_with_duckdb():
        paths = [urlparse(line).path for line in manifest_path.read_text().splitlines()]
        return duckdb.sql("FROM read_csv(?) ORDER BY id", params=[paths]).fetchall()

    exports.write("numbers", spark.range(5))
    exports.write("numbers", spark.range(10, 12))
    with pytest.raises(Stopped), stopping_before_commit("numbers"):
        exports.write("numbers", spark.range(20, 29))
    assert (
        read_with_duckdb()
        == collect_sorted(spark.table("published.numbers"))
        == [(10,), (11,)]
    )
    assert str(manifest_path.parent) not in exports.versions("numbers").unused()


def test_missing_export_is_empty_and_malformed_export_raises(spark, tmp_path, caplog):
    exports = Exports(spark, str(tmp_path))
    empty_df = exports.read_or_empty("attrition_risk")
    assert (empty_df.count(), empty_df.columns) == (0, EXPORTS["attrition_risk"].names)
    assert "no attrition_risk export" in caplog.text

    (tmp_path / "attrition_risk.csv").write_text(
        "Employee ID,Risk Score\nE1,not a number\n"
    )
    with pytest.raises(Exception, match="does not fit"):
        exports.read_or_empty("attrition_risk").collect()


def test_non_strict_read_keeps_records_with_missing_or_extra_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,n\nshort\nlong,2,surplus\n")
    df = read_csv(spark, str(tmp_path), schema(name=TEXT, n=LONG), strict=False)
    assert collect_sorted(df) == [("long", 2), ("short", None)]


def test_coalesces_small_files_and_skips_sort_for_single_line_records(
    spark, tmp_path, monkeypatch
):
    for i in range(100):
        (tmp_path / f"{i}.csv").write_text(
            f'b,a\n"x,y",{i}\n' if i % 2 else f'a,b\n{i},"x,y"\n'
        )
    monkeypatch.delattr("crewlens.sources.csv._with_beginnings")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        df = read_csv(spark, str(tmp_path), schema(a=LONG, b=TEXT))
    assert collect_sorted(df) == [(i, "x,y") for i in range(100)]
    assert df.rdd.getNumPartitions() <= get_parallelism(spark)

"""Test helpers for building small DataFrames and comparing results."""

import csv
import io
import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import date
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from crewlens.ml.learners import Forest
from crewlens.schemas import TABLES
from crewlens.session import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from crewlens.sources import files
from crewlens.sources.scratch import create_literal_df, get_checkpoint_dir

TODAY = date(2026, 4, 4)
SMALL_FOREST = Forest(trees=20)

# These settings force small inputs through the code paths meant for very large tables.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_CONF: "6",
    BROADCAST_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Override the session config for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_before_commit(name: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to the named table or export, then fail later writes between data write and commit."""
    publish, commits = files.publish_text, count()

    def publish_or_fail(
        spark: SparkSession, path: str, text: str, temp_path: str
    ) -> bool:
        if f"/{name}/_manifests/" in path and next(commits) >= after:
            raise Stopped(path)
        return publish(spark, path, text, temp_path)

    with patch.object(files, "publish_text", publish_or_fail):
        yield


def create_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    return create_literal_df(spark, rows, StructType.fromDDL(ddl))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling missing columns with null."""
    return create_literal_df(
        spark,
        [[row.get(column) for column in TABLES[name].names] for row in rows],
        TABLES[name],
    )


def collect_sorted(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def read_csv_records(folder: str | Path) -> list[list[str]]:
    """Read a directory of CSV files in file name order with the standard library parser, skipping headers."""
    texts = (file.read_bytes().decode() for file in sorted(Path(folder).glob("*.csv")))
    return [
        record
        for text in texts
        for record in list(csv.reader(io.StringIO(text, newline="")))[1:]
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Count the rows output by the Parquet scans of an already collected DataFrame."""

    def sum_scan_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    return sum_scan_rows(collected_df._jdf.queryExecution().executedPlan())


def list_scratch_folders(spark: SparkSession) -> set[Path]:
    """Return the paths of all existing checkpoints and scratch tables."""
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    return {
        *checkpoint_dir.glob("rdd-*"),
        *checkpoint_dir.glob("*/rdd-*"),
        *checkpoint_dir.glob("table-*"),
    }


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order and with a float tolerance."""
    left = collect_sorted(actual)
    right = collect_sorted(expected)
    mismatches = [
        pair
        for pair in zip(left, right)
        if pair[0] != pair[1] and not all(map(_is_close, *pair))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(left)} and {len(right)} rows differ, such as {mismatches[:2]}"
    assert len(left) == len(right)


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    assert_same_rows(actual, expected)


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (1, 0) if v is None else (0, round(v, 7) if isinstance(v, float) else v)
        for v in row
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right

"""Tests for the JDBC source and sink, using an embedded in-memory database."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from crewlens.errors import SourceUnavailable
from crewlens.schemas import DATE, LONG, schema
from crewlens.sources.database import SETTINGS_PREFIX, Database, build_range_predicates
from tests.helpers import assert_same_rows, create_df, settings, collect_sorted


@pytest.fixture
def database(spark):
    return Database.scratch(spark)


def test_overwrite_and_append(spark, database):
    df = create_df(spark, "id long", [(1,), (None,), (2**63 - 1,), (-(2**63),)])
    for append, copies in [(True, 1), (True, 2), (False, 1)]:
        assert database.write("numbers", df, append=append) == 4
        assert sorted(
            collect_sorted(database.read("numbers", schema(id=LONG), "id")), key=repr
        ) == sorted(collect_sorted(df) * copies, key=repr)


def test_overwrite_and_append_preserve_gregorian_cutover_dates(spark, database):
    df = spark.range(32).selectExpr(
        "id", "date'1582-09-30' + int(nullif(id, 0)) AS day"
    )
    database.write("days", df)
    database.write("days", df, append=True)
    for partition_column in df.columns:
        assert_same_rows(
            database.read("days", schema(id=LONG, day=DATE), partition_column),
            df.union(df),
        )


def test_task_retry_does_not_duplicate_rows_in_target_table(
    spark, database, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc
    pending_retries = [spark.range(2)]

    def insert_with_one_retry(writer, url, table, properties):
        original_jdbc(writer, url, table, properties=properties)
        if pending_retries:
            original_jdbc(pending_retries.pop().write, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", insert_with_one_retry)
    database.write("numbers", spark.range(3))
    assert collect_sorted(database.read("numbers", schema(id=LONG), "id")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_unreachable_database_fails_fast(spark):
    with pytest.raises(SourceUnavailable, match="cannot be reached"):
        Database(spark, "jdbc:derby:memory:never_created").write(
            "numbers", spark.range(1)
        )


def test_reads_session_config_and_omits_password_from_repr(spark):
    # Dummy password, not a real credential.
    with settings(
        spark,
        {
            f"{SETTINGS_PREFIX}url": "jdbc:derby:memory:x",
            f"{SETTINGS_PREFIX}password": "made-up",
        },
    ):
        database = Database.from_session(spark)
    assert (database.url, database.properties) == (
        "jdbc:derby:memory:x",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)
    assert Database.from_session(spark) is None


def test_range_predicates_cover_all_values():
    assert build_range_predicates("c", 0, 9, 3) == [
        "(c < 3 OR c IS NULL)",
        "c >= 3 AND c < 6",
        "c >= 6",
    ]
    assert build_range_predicates("c", Decimal("0.0"), Decimal("1.0"), 2) == [
        "(c < 0.5 OR c IS NULL)",
        "c >= 0.5",
    ]
    assert (
        build_range_predicates("c", date(2020, 1, 1), date(2020, 1, 3), 2)[-1]
        == "c >= {d '2020-01-02'}"
    )
    assert (
        build_range_predicates("c", None, None, 8)
        == build_range_predicates("c", 4, 4, 8)
        == ["1 = 1"]
    )

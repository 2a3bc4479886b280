"""Tests for atomic and idempotent table writes, and for the shared scratch folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from crewlens.errors import ConcurrentWrite, MissingColumns, SourceUnavailable
from crewlens.schemas import LONG, TEXT, schema
from crewlens.session import run_in_parallel
from crewlens.sources.scratch import (
    CHECKPOINT_DIR_CONF,
    checkpoint,
    new_temp_path,
    released_afterwards,
    write_scratch_table,
    get_checkpoint_dir,
)
from crewlens.sources.tables import Table, conform_to_schema
from crewlens.sources.versions import Batch
from tests.helpers import list_scratch_folders, collect_sorted


@pytest.fixture
def numbers(spark, tmp_path):
    return Table(spark, str(tmp_path / "numbers"), schema(id=LONG))


def test_replace_accepts_dataframe_derived_from_same_table(spark, numbers):
    numbers.replace(spark.range(3))
    original_df = numbers.read()
    write_result = numbers.replace(
        original_df.withColumn("id", F.col("id") + 10), F.max("id").alias("highest")
    )
    assert collect_sorted(numbers.read()) == [(10,), (11,), (12,)]
    assert collect_sorted(original_df) == [(0,), (1,), (2,)]
    assert write_result.figures == {"rows": 3, "highest": 12}


def test_failed_write_preserves_existing_data(spark, numbers):
    first_write = numbers.replace(spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('stop')) as id"
    )
    with pytest.raises(Exception, match="stop"):
        numbers.replace(failing_df)
    assert collect_sorted(numbers.read()) == [(0,), (1,)]
    assert first_write.path not in numbers.versions.unused()

    numbers.replace(spark.range(1))
    assert collect_sorted(numbers.read()) == [(0,)]
    assert first_write.path in numbers.versions.unused()
    assert Path(first_write.path).exists()


def test_batch_append_is_idempotent_even_after_compaction(spark, numbers):
    for batch in [Batch("feed", 0), Batch("feed", 1), Batch("feed", 1), Batch("other")]:
        numbers.append(spark.range(1), batch=batch)
    assert numbers.read().count() == 3
    numbers.compact()
    assert len(numbers.versions.parts()) == 1
    assert numbers.append(spark.range(1), batch=Batch("feed", 1)).figures == {"rows": 0}
    assert numbers.read().count() == 3


def test_rejects_concurrent_write_that_commits_last(spark, numbers):
    with pytest.raises(ConcurrentWrite), numbers.versions.writing() as path:
        spark.range(5).write.parquet(path)
        numbers.replace(spark.range(1))
    assert numbers.read().count() == 1


@pytest.mark.parametrize("begins_plain", [False, True])
def test_replace_rejects_stale_snapshot(spark, tmp_path, begins_plain):
    table = Table(spark, str(tmp_path / "odd name 100%"), schema(id=LONG))
    if begins_plain:
        spark.range(2).write.parquet(table.path + ".parquet")
    else:
        table.replace(spark.range(2))
    stale_df = table.read()
    stale_version = table.versions.version()
    table.append(spark.range(5, 6))
    with pytest.raises(ConcurrentWrite):
        table.replace(stale_df.filter("id > 0"))
    with pytest.raises(ConcurrentWrite):
        table.replace(checkpoint(stale_df), based_on=stale_version)
    assert collect_sorted(table.read()) == [(0,), (1,), (5,)]


def test_scratch_cleanup_removes_only_folders_created_in_scope(spark):
    existing_df = checkpoint(spark.range(3))
    initial_folders = list_scratch_folders(spark)
    with released_afterwards(spark):
        run_in_parallel(
            spark,
            {
                1: lambda: checkpoint(existing_df),
                2: lambda: write_scratch_table(existing_df),
            },
        )
        assert len(list_scratch_folders(spark) - initial_folders) == 2
    assert list_scratch_folders(spark) <= initial_folders and existing_df.count() == 3


def test_append_to_plain_parquet_table_preserves_existing_rows(spark, numbers):
    spark.range(2).write.parquet(numbers.path + ".parquet")
    numbers.append(spark.range(5, 6))
    assert collect_sorted(numbers.read()) == [(0,), (1,), (5,)]


def test_errors_include_missing_table_and_column_names(spark, numbers):
    with pytest.raises(SourceUnavailable, match="numbers"):
        numbers.read()
    with pytest.raises(MissingColumns, match="id"):
        numbers.replace(spark.range(1).toDF("other"))
    assert numbers.read_or_empty().dtypes == [("id", "bigint")]


def test_conform_to_schema_reorders_drops_and_fills_columns(spark):
    df = spark.range(1).withColumn("extra", F.lit(1))
    assert conform_to_schema(df, schema(name=TEXT, id=TEXT)).first().asDict() == {
        "name": None,
        "id": "0",
    }


def test_scratch_folders_and_checkpoints_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_CONF, str(tmp_path))
    assert new_temp_path(session, "trial").startswith(str(tmp_path))
    checkpoint(session.range(1))
    assert list(tmp_path.glob("*/rdd-*"))


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

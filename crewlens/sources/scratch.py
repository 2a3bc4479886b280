"""Store intermediate results in the shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewlens.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
STEPS_PER_CHECKPOINT = 10

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_block", default=None
)


@contextmanager
def released_afterwards(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the checkpoints and scratch tables that this module created inside the block.

    They contain names and salaries, so they should not outlive the job. The block's results must not depend on them.
    """
    scratch_folders: list[str] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scratch_folders:
            fs, hadoop_path = files.get_fs_and_path(spark, folder)
            fs.delete(hadoop_path, True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Set up and return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions get a default."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or current_dir
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="crewlens-")
    if current_dir is None or not f"{current_dir}/".startswith(
        f"{files.qualify_path(spark, checkpoint_dir)}/"
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a :func:`new_temp_path` registered for cleanup by the enclosing :func:`released_afterwards`, if any."""
    path = new_temp_path(spark, prefix)
    if (scratch_folders := _scoped_scratch_folders.get()) is not None:
        scratch_folders.append(path)
    return path


def observe_metrics(
    df: DataFrame, metrics: Iterable[Column] = ()
) -> tuple[DataFrame, Observation]:
    """Collect the row count and additional ``metrics`` during the next action, without an extra pass over the data."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows"), *metrics), observation


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once. Use for results that several plans share or that must not change between reads."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (scratch_folders := _scoped_scratch_folders.get()) is not None:
        scratch_folders.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def checkpoint_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and return it with its row count and the given metrics."""
    observed_df, observation = observe_metrics(df, metrics)
    return checkpoint(observed_df), observation.get


def write_scratch_table(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`checkpoint_with_metrics`, but write Parquet for column pruning and accurate size estimates."""
    spark = df.sparkSession
    path = new_scratch_folder(spark, "table")
    observed_df, observation = observe_metrics(df, metrics)
    observed_df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), observation.get


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a small number of local rows, such as a job's result."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class Iterated:
    """A cached RDD for iterative updates, checkpointed periodically to truncate lineage and cleaned up on exit."""

    def __init__(self, spark: SparkSession, start: RDD):
        get_checkpoint_dir(spark)
        self.spark = spark
        self.current = start.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._steps = 0
        self._previous: RDD | None = None
        self._checkpoint: str | None = None

    def __enter__(self) -> "Iterated":
        return self

    def __exit__(self, *_: object) -> None:
        self._release_earlier_steps()
        self.current.unpersist()
        self._replace_checkpoint(None)

    def advance(self, step_fn: Callable) -> None:
        """Lazily apply ``step_fn`` to each record. The RDD must have been fully materialized since the last step."""
        self._release_earlier_steps()
        self._previous, self._steps = self.current, self._steps + 1
        self.current = self.current.map(step_fn).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        if self._steps % STEPS_PER_CHECKPOINT == 0:
            self.current.checkpoint()

    def _release_earlier_steps(self) -> None:
        if self._previous is not None:
            self._previous.unpersist()
        if self.current.isCheckpointed():
            self._replace_checkpoint(self.current.getCheckpointFile())

    def _replace_checkpoint(self, new_path: str | None) -> None:
        if self._checkpoint is not None:
            fs, hadoop_path = files.get_fs_and_path(self.spark, self._checkpoint)
            fs.delete(hadoop_path, True)
        self._checkpoint = new_path

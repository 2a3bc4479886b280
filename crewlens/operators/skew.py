"""Hot key detection, salted joins and partitioning for skewed data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from crewlens.session import (
    get_broadcast_threshold,
    get_hot_key_threshold,
    get_parallelism,
)
from crewlens.sources.scratch import checkpoint_with_metrics

CHUNK_COLUMN = "_piece"

# Any key outside the 1,000 most frequent has under 0.1% of the rows and gets no skew handling.
MAX_HOT_KEYS = 1000
SAMPLED_ROWS_PER_HOT_KEY = 200
BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys with too many rows for one task, and the number of chunks to distribute them across.

    Classifying a key as hot affects only partitioning, never the result.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    pieces: int = 1
    key_types: tuple[DataType, ...] = ()

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> "HotKeys":
        """Detect hot keys from a small sample. Skip sampling if ``row_count`` is within the hot key threshold."""
        threshold = get_hot_key_threshold(df.sparkSession)
        if row_count is not None and row_count <= threshold:
            return cls(tuple(keys))
        fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
        counts = (
            df.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(F.xxhash64(*keys).alias("hash"))
            .count()
        )
        hot_key_counts = (
            counts.filter(F.col("count") > threshold * fraction)
            .orderBy(F.desc("count"))
            .take(MAX_HOT_KEYS)
        )
        target_chunks = math.ceil(
            2 * sum(row["count"] for row in hot_key_counts) / fraction / threshold
        )
        num_chunks = max(1, min(target_chunks, 4 * get_parallelism(df.sparkSession)))
        key_types = tuple(df.schema[key].dataType for key in keys)
        return cls(
            tuple(keys),
            tuple(row["hash"] for row in hot_key_counts),
            num_chunks,
            key_types,
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def is_hot(self) -> Column:
        """Return a predicate matching rows with a hot key. Null is treated like any other key value."""
        # Cast first: equal numbers hash differently across types, and the other side of a join may use another type.
        keys = [
            F.col(key).try_cast(data_type)
            for key, data_type in zip(self.keys, self.key_types)
        ]
        return F.xxhash64(*keys).isin(*self.hashes) if self else F.lit(False)

    def ordinary(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key, all assigned to chunk 0."""
        return df.filter(~self.is_hot()).withColumn(CHUNK_COLUMN, F.lit(0))

    def cut(self, df: DataFrame, order: Sequence[Column]) -> DataFrame:
        """Range-partition hot-key rows into consecutive chunks of similar size. ``order`` must be a total order."""
        partitioned = df.filter(self.is_hot()).repartitionByRange(
            self.pieces, *self.keys, *order
        )
        return partitioned.withColumn(CHUNK_COLUMN, F.spark_partition_id())

    def salt(self, df: DataFrame) -> DataFrame:
        """Salt hot-key rows by partition id, which is stable across task retries. Other rows go to chunk 0."""
        return df.withColumn(
            CHUNK_COLUMN,
            F.when(self.is_hot(), F.spark_partition_id() % self.pieces).otherwise(0),
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Prepare the other side of a join by replicating its hot-key rows once per chunk."""
        if not self:
            return df.withColumn(CHUNK_COLUMN, F.lit(0))
        last_chunk = F.when(self.is_hot(), self.pieces - 1).otherwise(0)
        return df.withColumn(CHUNK_COLUMN, F.explode(F.sequence(F.lit(0), last_chunk)))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Join two large tables on ``keys`` (and ``where``), salting the hot keys of ``left`` across several tasks.

    ``how`` must be an inner, left, semi or anti join. ``row_count`` is the number of rows in ``left``, if known.
    """
    hot_keys = HotKeys.find(left, keys, row_count)
    if not hot_keys:
        return _join(left, right, keys, how, where)
    return _join(
        hot_keys.salt(left),
        hot_keys.replicate(right),
        [*keys, CHUNK_COLUMN],
        how,
        where,
    ).drop(CHUNK_COLUMN)


@dataclass(frozen=True)
class Lookup:
    """A lookup table and its estimated size. Usually small, but may grow with the data (e.g. pay bands per title)."""

    rows: DataFrame
    size_in_bytes: int

    @classmethod
    def measure(cls, df: DataFrame) -> "Lookup":
        """Checkpoint ``df`` and estimate its size in the same pass."""
        checkpointed, metrics = checkpoint_with_metrics(
            df, estimate_table_bytes(df.schema).alias("bytes")
        )
        return cls(checkpointed, metrics["bytes"])

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        where: Column | None = None,
    ) -> DataFrame:
        """Join ``df`` to this table, using a broadcast join up to the size threshold and a salted join above it."""
        if self.size_in_bytes <= get_broadcast_threshold(df.sparkSession):
            return _join(df, F.broadcast(self.rows), keys, how, where)
        return salted_join(df, self.rows, keys, how, where)


def estimate_table_bytes(schema: StructType) -> Column:
    """Return an aggregate that estimates the in-memory size of string, fixed-width and numeric array columns."""
    size = F.lit(BYTES_PER_FIELD * len(schema)).cast("long")
    for field in schema:
        if isinstance(field.dataType, StringType):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType):
            size += F.coalesce(F.array_size(field.name), F.lit(0)) * BYTES_PER_FIELD
    return F.coalesce(F.sum(size), F.lit(0))


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    if where is None:
        return left.join(right, list(keys), how)
    key_aliases = {key: f"_other_{key}" for key in keys}
    key_conditions = [F.col(key) == F.col(name) for key, name in key_aliases.items()]
    return left.join(
        right.withColumnsRenamed(key_aliases), [*key_conditions, where], how
    ).drop(*key_aliases.values())

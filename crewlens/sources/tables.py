"""Parquet tables with declared schemas, atomic overwrites and idempotent appends."""

import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crewlens.errors import MissingColumns, SourceUnavailable
from crewlens.schemas import TABLES
from crewlens.sources.scratch import new_temp_path, observe_metrics
from crewlens.sources.versions import Batch, VersionedFolder

log = logging.getLogger(__name__)


class TableSource(Protocol):
    """Interface for reading tables by name, implemented by a :class:`Store` or a database."""

    def read(self, name: str) -> DataFrame:
        """Read the named table with its declared schema, or raise ``SourceUnavailable`` if it is unavailable."""


@dataclass(frozen=True)
class WriteResult:
    """The result of a write: the rows read back from storage, the output path and the observed metrics."""

    rows: DataFrame
    path: str | None
    figures: dict[str, Any]


def log_write(message: str, result: WriteResult) -> WriteResult:
    """Log a write's metrics and path, and return the result unchanged."""
    log.info("%s: %s in %s", message, result.figures, result.path)
    return result


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Fail fast with ``MissingColumns`` if any ``required`` column is missing from ``columns``."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise MissingColumns(
            f"{source_name} lacks the required columns {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` by name, dropping extra columns and filling missing ones with null."""
    present_columns = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present_columns else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        ]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(0).select(), schema)


@dataclass(frozen=True)
class Table:
    """A Parquet table. If no schema is declared, it is inferred from the data files."""

    spark: SparkSession
    path: str
    schema: StructType | None = None
    writer_options: Mapping[str, Any] = field(default_factory=dict)

    @property
    def versions(self) -> VersionedFolder:
        """The versioned folder that stores the table."""
        return VersionedFolder(self.spark, self.path, ".parquet")

    def with_options(self, writer_options: Mapping[str, Any]) -> "Table":
        """Return the same table configured with the given Parquet writer options."""
        return Table(self.spark, self.path, self.schema, writer_options)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        parts = self.versions.parts()
        if not parts:
            raise SourceUnavailable(f"There is no table at {self.path}")
        return (
            self.spark.read.schema(self.schema) if self.schema else self.spark.read
        ).parquet(*parts)

    def read_or_empty(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame with the declared schema if there is none."""
        try:
            return self.read()
        except SourceUnavailable:
            return create_empty_df(self.spark, self.schema)

    def replace(
        self,
        df: DataFrame,
        *metrics: Column,
        batch: Batch | None = None,
        based_on: int | None = None,
    ) -> WriteResult:
        """Overwrite the table with ``df``.

        ``df`` may be derived from the table itself; ``ConcurrentWrite`` is raised if the table has changed since it
        was read. If a checkpoint has truncated the lineage, pass the version that was read as ``based_on``. Columns
        outside the declared schema, such as each row's merge action, are returned in the result but are not part of
        the table. A ``batch`` that has already been applied is skipped.
        """
        return self._write(df, metrics, False, batch, based_on, ())

    def append(
        self,
        df: DataFrame,
        *metrics: Column,
        batch: Batch | None = None,
        based_on: int | None = None,
        instead_of: Collection[str] = (),
    ) -> WriteResult:
        """Like :meth:`replace`, but append ``df``, replacing only parts in ``instead_of`` and not rewriting others."""
        return self._write(df, metrics, True, batch, based_on, instead_of)

    def compact(self) -> WriteResult:
        """Compact the small files from repeated appends, preserving the record of applied batches."""
        return self.replace(self.read().hint("rebalance"))

    def _write(
        self,
        df: DataFrame,
        metrics: Iterable[Column],
        append: bool,
        batch: Batch | None,
        based_on: int | None,
        instead_of: Collection[str],
    ) -> WriteResult:
        if self.schema:
            require_columns(df.columns, self.schema.names, f"The data for {self.path}")
        if batch and self.versions.has_applied(batch):
            log.info("%s already holds %s", self.path, batch)
            return WriteResult(
                create_empty_df(self.spark, df.schema), None, {"rows": 0}
            )
        based_on = self.versions.version_behind(df) if based_on is None else based_on
        observed_df, observation = observe_metrics(df, metrics)
        with self.versions.writing(append, batch, based_on, instead_of) as path:
            observed_df.write.options(**self.writer_options).parquet(path)
        result = WriteResult(
            self.spark.read.schema(df.schema).parquet(path), path, observation.get
        )
        return log_write(
            "Appended to a table" if append else "Replaced a table", result
        )


@dataclass(frozen=True)
class Store:
    """A folder of tables, each either an unversioned ``NAME.parquet`` or a ``NAME`` folder written by this library."""

    spark: SparkSession
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Return a new, empty store under the checkpoint directory."""
        return cls(spark, new_temp_path(spark, "store"))

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Return the named table with the given schema, defaulting to its declared schema."""
        return Table(self.spark, f"{self.folder}/{name}", schema or TABLES.get(name))

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of the named table."""
        return self.table(name).read()

    def working_copy(self, *names: str) -> "Store":
        """Copy tables to a scratch store so that a load can be tested without modifying the originals."""
        scratch_store = Store.scratch(self.spark)
        for name in names:
            scratch_store.table(name).replace(self.read(name))
        return scratch_store

"""Read and write the CSV exports consumed by dashboards and BI tools."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from crewlens.errors import SourceUnavailable
from crewlens.schemas import EXPORTS
from crewlens.sources import files
from crewlens.sources.csv import CSV_READ_OPTIONS, read_csv, read_written_csv, write_csv
from crewlens.sources.scratch import new_temp_path, observe_metrics
from crewlens.sources.tables import WriteResult, create_empty_df, log_write
from crewlens.sources.versions import CURRENT, VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Exports:
    """A folder of named exports, each fully replaced on write. An external, unversioned ``NAME.csv`` is also readable.

    Consumers that don't use this library locate an export through the file list at its fixed :meth:`address`. If
    ``catalog`` names a database, each export is also registered there as an external table over its latest files.
    """

    spark: SparkSession
    folder: str
    catalog: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Exports":
        """Return a new, empty export folder under the checkpoint directory."""
        return cls(spark, new_temp_path(spark, "exports"))

    def versions(self, name: str) -> VersionedFolder:
        """Return the versioned folder that stores an export."""
        return VersionedFolder(self.spark, f"{self.folder}/{name}", ".csv")

    def path(self, name: str) -> str | None:
        """Return the path of an export's current version, or None if no write has completed."""
        return next(iter(self.versions(name).parts()), None)

    @staticmethod
    def address(name: str) -> str:
        """Return the path, relative to the export folder, of the text file listing the latest CSV files' full paths."""
        return f"{name}/{CURRENT}/files.txt"

    def read_at_address(self, name: str) -> DataFrame:
        """Read the files currently listed at :meth:`address`, as an external consumer would."""
        csv_paths = files.read_text(
            self.spark, f"{self.folder}/{self.address(name)}"
        ).splitlines()
        return read_written_csv(self.spark, csv_paths, EXPORTS[name])

    def write(
        self,
        name: str,
        df: DataFrame,
        *metrics: Column,
        order: Sequence[Column | str] = (),
    ) -> WriteResult:
        """Overwrite an export. If ``order`` is given, rows are globally sorted across files in file name order."""
        df = df.orderBy(*order) if order else df
        df = df.select(EXPORTS[name].names) if name in EXPORTS else df
        observed_df, observation = observe_metrics(df, metrics)
        with self.versions(name).writing() as path:
            write_csv(observed_df, path)
        self._announce(name, df.schema)
        result = WriteResult(
            read_written_csv(self.spark, path, df.schema), path, observation.get
        )
        return log_write(f"Exported {name}", result)

    def read(self, name: str) -> DataFrame:
        """Read an export with its declared schema. Headers may use any case, be padded or contain spaces."""
        path = self.path(name)
        if path is None:
            raise SourceUnavailable(f"There is no {name} export in {self.folder}")
        if path.endswith(".csv"):
            return read_csv(
                self.spark, path, EXPORTS[name], required=EXPORTS[name].names[:1]
            )
        return read_written_csv(self.spark, path, EXPORTS[name])

    def read_or_empty(self, name: str) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the export is missing. Other errors propagate."""
        if self.path(name) is None:
            log.warning(
                "There is no %s export in %s; it counts as empty", name, self.folder
            )
            return create_empty_df(self.spark, EXPORTS[name])
        return self.read(name)

    def _announce(self, name: str, schema: StructType) -> None:
        """Point the file list and catalog table at the current version. Until then, they serve the intact old one."""
        path = files.qualify_path(self.spark, self.path(name))
        file_list = "".join(
            f"{path}/{file}\n"
            for file in files.list_names(self.spark, path)
            if file.endswith(".csv")
        )
        files.write_bytes(
            self.spark,
            f"{self.folder}/{self.address(name)}",
            file_list.encode(),
            rewrite=True,
        )
        if self.catalog is None:
            return
        table = f"{self.catalog}.{name}"
        if self.spark.catalog.tableExists(table):
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(:table) SET LOCATION :path",
                args={"table": table, "path": path},
            )
        else:
            self.spark.catalog.createTable(
                table, path, "csv", schema, **CSV_READ_OPTIONS
            )

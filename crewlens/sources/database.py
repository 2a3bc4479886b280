"""Read and write relational database tables over JDBC."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crewlens.errors import SourceUnavailable
from crewlens.schemas import DATE, TABLES, TEXT
from crewlens.sources.tables import conform_to_schema

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.crewlens.jdbc."
SCRATCH_PREFIX = "spark.crewlens.scratchJdbc."
LOAD_ATTEMPTS = 3

# The range partition column used to read each table in parallel.
PARTITION_COLUMNS = {
    "employees": "hiredate",
    "performance_ratings": "id",
    "salary_benchmarks": "id",
    "attrition_risk": "risk_score",
}

_TRANSFER_OPTIONS = {
    "batchsize": "5000",
    "fetchsize": "5000",
    "preferTimestampNTZ": "true",
}

# JDBC's hybrid Julian/Gregorian calendar omits the ten days between these dates, so they are transferred as strings.
_LAST_JULIAN_DAY = "1582-10-04"
_FIRST_GREGORIAN_DAY = "1582-10-15"

# In-memory Derby: disable the log file in the working directory and size the page cache to fit the indexes.
_DERBY_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.pageCacheSize": "50000",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``properties`` holds ``user``, ``password`` and any Spark JDBC options."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(
        cls, spark: SparkSession, prefix: str = SETTINGS_PREFIX
    ) -> "Database | None":
        """Load ``url``, ``connections`` and JDBC properties from the config under ``prefix``; None if no URL is set."""
        settings = {
            key.removeprefix(prefix): v
            for key, v in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        connections = int(settings.pop("connections", cls.connections))
        return (
            cls(spark, settings.pop("url"), settings, connections)
            if "url" in settings
            else None
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Database":
        """Return the trial-load database set under ``spark.crewlens.scratchJdbc.``, or a new in-memory Derby one.

        An in-memory database is only visible to this process, so the config is required on a cluster.
        """
        configured_db = cls.from_session(spark, SCRATCH_PREFIX)
        if configured_db:
            return configured_db
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise SourceUnavailable(
                f"Set {SCRATCH_PREFIX}url to a database that every executor can reach"
            )
        for name, value in _DERBY_PROPERTIES.items():
            spark._jvm.java.lang.System.setProperty(name, value)
        return cls(spark, f"jdbc:derby:memory:crewlens_{uuid.uuid4().hex};create=true")

    def check(self) -> None:
        """Raise ``SourceUnavailable`` if a connection cannot be opened."""
        with self._transaction():
            log.debug("The database answers")

    def read(
        self,
        name: str,
        schema: StructType | None = None,
        partition_col: str | None = None,
    ) -> DataFrame:
        """Read a full table in parallel over multiple connections."""
        return self._scan(
            name, schema or TABLES[name], partition_col or PARTITION_COLUMNS[name]
        )

    def query(
        self,
        sql: str,
        schema: StructType,
        partition_col: str,
        bounds_table: str | None = None,
    ) -> DataFrame:
        """Read a query result, range-partitioned on the numeric or date column ``partition_col``.

        Pass a table containing that column as ``bounds_table`` to avoid running the query just to get its bounds.
        """
        return self._scan(f"({sql}) extracted", schema, partition_col, bounds_table)

    def write(
        self,
        name: str,
        df: DataFrame,
        append: bool = False,
        join_keys: Sequence[str] = (),
    ) -> int:
        """Overwrite or append to a table, and return the number of rows written.

        Rows are loaded into a staging table and published in one transaction, so readers never see a partial load.
        ``join_keys`` lists the non-null columns that queries join on; the first is indexed when a table is created.
        """
        self.check()
        text_keys = [
            column for column in join_keys if df.schema[column].dataType == TEXT
        ]
        row_count, widths, gap_columns = df.agg(
            F.count("*"),
            F.array(*(F.max(F.octet_length(column)) for column in text_keys)),
            F.array_compact(
                F.array(
                    *(
                        F.max(F.when(_is_in_calendar_gap(column), column))
                        for column in _date_columns(df)
                    )
                )
            ),
        ).first()
        # Some databases cannot index or compare unbounded text types.
        key_types = ", ".join(
            f"{key} VARCHAR({max(width or 0, 255)})"
            for key, width in zip(text_keys, widths)
        )
        text_columns = {
            _text_column_name(column): F.when(
                _is_in_calendar_gap(column), F.col(column).cast(TEXT)
            )
            for column in gap_columns
        }
        staging_table = self._stage(
            name, df.withColumns(text_columns), row_count, key_types
        )
        table_exists = self._has_table(name)
        with self._transaction() as statement:
            for column in gap_columns:
                text_column = self.quote(_text_column_name(column))
                date_expr = f"DATE(CAST({text_column} AS CHAR(10)))"
                statement.execute(
                    f"UPDATE {staging_table} SET {self.quote(column)} = {date_expr} WHERE {text_column} IS NOT NULL"
                )
                statement.execute(
                    f"ALTER TABLE {staging_table} DROP COLUMN {text_column}"
                )
            if append and table_exists:
                columns = ", ".join(map(self.quote, df.columns))
                statement.execute(
                    f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {staging_table}"
                )
                statement.execute(f"DROP TABLE {staging_table}")
            else:
                if join_keys:
                    statement.execute(
                        f"CREATE INDEX {staging_table}_key ON {staging_table} ({self.quote(join_keys[0])})"
                    )
                if table_exists:
                    statement.execute(f"DROP TABLE {name}")
                statement.execute(self._rename(staging_table, name))
        log.info("Wrote %d rows to database table %s", row_count, name)
        return row_count

    def quote(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return (
            f"`{column}`"
            if self.url.startswith(("jdbc:mysql", "jdbc:mariadb"))
            else f'"{column}"'
        )

    def _rename(self, old_name: str, new_name: str) -> str:
        if self.url.startswith("jdbc:derby"):
            return f"RENAME TABLE {old_name} TO {new_name}"
        return f"ALTER TABLE {old_name} RENAME TO {new_name}"

    def _stage(
        self, name: str, df: DataFrame, expected_count: int, key_types: str
    ) -> str:
        """Load a new staging table. Task retries can insert duplicates, so reload on a row count mismatch."""
        options = {**self._options(), "numPartitions": str(self.connections)}
        if key_types:
            options["createTableColumnTypes"] = key_types
        for _ in range(LOAD_ATTEMPTS):
            staging_table = f"{name}_{uuid.uuid4().hex[:8]}"
            df.write.jdbc(self.url, staging_table, properties=options)
            if (
                self._first_row(f"SELECT COUNT(*) AS loaded FROM {staging_table}")[0]
                == expected_count
            ):
                return staging_table
            log.warning(
                "A retried task repeated rows in %s; loading again", staging_table
            )
            with self._transaction() as statement:
                statement.execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"Could not load exactly {expected_count} rows into {name} in {LOAD_ATTEMPTS} attempts"
        )

    def _scan(
        self,
        relation: str,
        schema: StructType,
        partition_col: str,
        bounds_table: str | None = None,
    ) -> DataFrame:
        self.check()
        column = self.quote(partition_col)
        bounds_query = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {bounds_table or relation}"
        predicates = build_range_predicates(
            column, *self._first_row(bounds_query), self.connections
        )
        return conform_to_schema(self._read_ranges(relation, predicates), schema)

    def _read_ranges(self, relation: str, predicates: list[str]) -> DataFrame:
        read_jdbc = partial(
            self.spark.read.jdbc,
            self.url,
            predicates=predicates,
            properties=self._options(),
        )
        raw_df = read_jdbc(relation)
        date_columns = _date_columns(raw_df)
        select_exprs = [
            *map(self.quote, raw_df.columns),
            *map(self._skipped_day_as_text, date_columns),
        ]
        df = read_jdbc(f"(SELECT {', '.join(select_exprs)} FROM {relation}) spelled")
        date_exprs = {
            column: F.coalesce(F.col(_text_column_name(column)).cast(DATE), column)
            for column in date_columns
        }
        return df.withColumns(date_exprs).drop(*map(_text_column_name, date_columns))

    def _skipped_day_as_text(self, column: str) -> str:
        quoted = self.quote(column)
        is_in_gap = f"{quoted} > {{d '{_LAST_JULIAN_DAY}'}} AND {quoted} < {{d '{_FIRST_GREGORIAN_DAY}'}}"
        return f"CASE WHEN {is_in_gap} THEN CAST({quoted} AS CHAR(10)) END AS {self.quote(_text_column_name(column))}"

    def _first_row(self, sql: str) -> tuple:
        return self.spark.read.jdbc(
            self.url, f"({sql}) figures", properties=self._options()
        ).collect()[0]

    def _options(self) -> dict[str, str]:
        return {**_TRANSFER_OPTIONS, **self.properties}

    def _has_table(self, name: str) -> bool:
        try:
            with self._transaction() as statement:
                statement.execute(f"SELECT 1 FROM {name} WHERE 1 = 0")
        except Py4JJavaError:
            return False
        return True

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        try:
            connection = java.sql.DriverManager.getConnection(self.url, properties)
        except Py4JJavaError as error:
            raise SourceUnavailable(
                "The database cannot be reached; check its URL and credentials"
            ) from error
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def build_range_predicates(
    column: str,
    lower_bound: int | Decimal | date | None,
    upper_bound: int | Decimal | date | None,
    num_partitions: int,
) -> list[str]:
    """Build up to ``num_partitions`` disjoint SQL predicates covering all rows, including nulls and outliers."""
    if lower_bound == upper_bound or num_partitions < 2:
        return ["1 = 1"]
    span = upper_bound - lower_bound
    offsets = {
        (
            span * i // num_partitions
            if isinstance(span, int)
            else span * i / num_partitions
        )
        for i in range(1, num_partitions)
    }
    boundaries = [
        _boundary_literal(boundary)
        for boundary in sorted({lower_bound + offset for offset in offsets})
    ]
    inner_predicates = [
        f"{column} >= {low} AND {column} < {high}"
        for low, high in zip(boundaries, boundaries[1:])
    ]
    return [
        f"({column} < {boundaries[0]} OR {column} IS NULL)",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]


def _boundary_literal(boundary: int | Decimal | date) -> str:
    """Format a partition boundary as a SQL literal, moving dates in the calendar gap to the first Gregorian day.

    JDBC would otherwise shift such a date ten days forward, past the next boundary, and the ranges would overlap.
    """
    if not isinstance(boundary, date):
        return str(boundary)
    iso_date = boundary.isoformat()
    return f"{{d '{max(iso_date, _FIRST_GREGORIAN_DAY) if iso_date > _LAST_JULIAN_DAY else iso_date}'}}"


def _date_columns(df: DataFrame) -> list[str]:
    return [column.name for column in df.schema if column.dataType == DATE]


def _is_in_calendar_gap(column: str) -> Column:
    return (F.col(column) > _LAST_JULIAN_DAY) & (F.col(column) < _FIRST_GREGORIAN_DAY)


def _text_column_name(column: str) -> str:
    return f"{column}_as_text"

"""Streaming jobs for uploaded employee records."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crewlens.functions.labels import is_active
from crewlens.functions.numbers import money_total
from crewlens.ml.features import department_pay, with_features
from crewlens.ml.model import ModelStore
from crewlens.operators import integrity, pay
from crewlens.operators.ranking import union_by_name
from crewlens.schemas import EMPLOYEE_RECORD, LONG, MONEY_TOTAL, TEXT, TIMESTAMP, schema
from crewlens.sources.scratch import checkpoint, released_afterwards
from crewlens.sources.tables import Store, Table, conform_to_schema, create_empty_df
from crewlens.sources.versions import Batch
from crewlens.streaming.batches import Feed
from crewlens.streaming.history import CompactedEmployeeLog, Touched

_TRACKED_EMPLOYEE = schema(EMPLOYEE_RECORD, exported_at=TIMESTAMP, row_id=LONG)
_HEADCOUNT_COLUMNS = (
    "employee_id",
    "department",
    "termdate",
    "salary",
    "exported_at",
    "row_id",
)
_DEPARTMENT_METRICS = schema(
    department=TEXT, active=LONG, terminated=LONG, active_payroll=MONEY_TOTAL
)


class LiveEmployees:
    """Upserts uploads into the employees table in ``store``. Late-arriving records never overwrite newer ones."""

    def __init__(self, store: Store):
        self.people = CompactedEmployeeLog(
            store.table("live_employees", _TRACKED_EMPLOYEE), ("exported_at", "row_id")
        )
        self.quarantine = store.table("rejected_employee_uploads")

    def follow(self, uploads: Feed, snapshot: DataFrame) -> StreamingQuery:
        """Bootstrap from ``snapshot``, unless an earlier run already did, and start upserting the uploads."""
        self._start_from(
            conform_to_schema(snapshot, _TRACKED_EMPLOYEE), Batch("stored employees")
        )
        return uploads.start(self._apply, required=EMPLOYEE_RECORD.names)

    def employees(self) -> DataFrame:
        """Return the latest record for each employee, with its upload row ID as ``source_row_id``."""
        return self.people.read().select(
            *EMPLOYEE_RECORD.names, F.col("row_id").alias("source_row_id")
        )

    def _start_from(self, snapshot: DataFrame, batch: Batch) -> None:
        self.people.merge(snapshot, batch)

    def _apply(self, raw_df: DataFrame, batch: Batch) -> None:
        validated = checkpoint(integrity.validate_employee_records(raw_df))
        self.quarantine.append(integrity.get_invalid_records(validated), batch=batch)
        self._merge(
            self.people.winners(
                integrity.get_valid_records(validated).select(_TRACKED_EMPLOYEE.names)
            ),
            batch,
        )

    def _merge(self, records: DataFrame, batch: Batch) -> None:
        self.people.merge(records, batch)


class LiveHeadcount(LiveEmployees):
    """Extends :class:`LiveEmployees` with incrementally updated headcount and payroll per department.

    Each batch subtracts the affected employees' previous records from the metrics and adds their current ones.
    """

    def __init__(self, store: Store):
        super().__init__(store)
        self.figures = store.table("department_headcount", _DEPARTMENT_METRICS)

    def departments(self) -> DataFrame:
        """Return the current metrics for each department with at least one employee."""
        return self.figures.read()

    def _start_from(self, snapshot: DataFrame, batch: Batch) -> None:
        super()._start_from(snapshot, batch)
        self.figures.replace(
            _sum_headcount_deltas(_headcount_deltas(snapshot, 1)), batch=batch
        )

    def _merge(self, records: DataFrame, batch: Batch) -> None:
        before = checkpoint(self.people.read(Touched.by(records), _HEADCOUNT_COLUMNS))
        after = self.people.winners(
            before.unionByName(records.select(*_HEADCOUNT_COLUMNS))
        )
        # Commit the metrics before the employees, so a retried batch can still read the previous employee records.
        metrics = _sum_headcount_deltas(
            self.figures.read(),
            _headcount_deltas(before, -1),
            _headcount_deltas(after, 1),
        )
        self.figures.replace(metrics, batch=batch)
        super()._merge(records, batch)


def alert_below_market(
    uploads: Feed, bands: DataFrame, alerts: Table
) -> StreamingQuery:
    """Append an alert for every incoming record that puts an active employee's pay below the given bands."""
    market_mids = pay.build_market_mid_lookup(bands)

    def build_alerts(raw_df: DataFrame) -> DataFrame:
        return pay.below_market_alerts(
            integrity.parse_employee_records(raw_df), market_mids
        )

    return _start_append_stream(uploads, build_alerts, alerts)


def score_uploads(
    uploads: Feed, employees: DataFrame, models: ModelStore, scores: Table, as_of: date
) -> StreamingQuery:
    """Append the saved model's score for every valid incoming record of an active employee.

    Pay is compared with the department means of ``employees``, so a score never depends on the rest of its batch.
    """
    model = models.load()
    department_means = department_pay(employees)

    def score_batch(raw_df: DataFrame) -> DataFrame:
        # Without the checkpoint, each filter re-parses the raw columns, generating a method too large for JVM compilation.
        validated = checkpoint(
            integrity.validate_employee_records(raw_df).drop("raw", "violations")
        )
        scored = model.score(
            with_features(
                integrity.get_valid_records(validated), as_of, department_means
            )
        )
        return scored.select(
            "row_id", "employee_id", "age", "length_of_hire", "risk_score", "risk_label"
        )

    return _start_append_stream(uploads, score_batch, scores)


def _start_append_stream(
    uploads: Feed, transform: Callable[[DataFrame], DataFrame], table: Table
) -> StreamingQuery:
    """Append each transformed batch. The table is created up front so it is readable before any records arrive."""
    spark = table.spark
    with released_afterwards(spark):
        output_schema = transform(create_empty_df(spark, uploads.rows.schema)).schema
    table.append(create_empty_df(spark, output_schema), batch=Batch("empty table"))
    return uploads.start(
        lambda raw_df, batch: table.append(transform(raw_df), batch=batch)
    )


def _headcount_deltas(employees: DataFrame, sign: int) -> DataFrame:
    return employees.filter(F.col("department").isNotNull()).select(
        "department",
        (is_active().cast("long") * sign).alias("active"),
        ((~is_active()).cast("long") * sign).alias("terminated"),
        F.when(is_active(), F.col("salary") * sign).alias("active_payroll"),
    )


def _sum_headcount_deltas(*deltas: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in ("active", "terminated"))
    payroll = money_total(F.col("active_payroll")).alias("active_payroll")
    totals = union_by_name(deltas).groupBy("department").agg(*counts, payroll)
    return totals.filter(F.col("active") + F.col("terminated") > 0)

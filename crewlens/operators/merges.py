"""Insert, upsert and delete transformations for stored tables, including audit timestamps and surrogate keys."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.functions.dates import run_timestamp
from crewlens.operators.ranking import get_latest_per_key, number_rows
from crewlens.operators.skew import Lookup
from crewlens.operators.workforce import to_national_benchmarks
from crewlens.schemas import EMPLOYEE_RECORD, TABLES
from crewlens.sources.tables import conform_to_schema

DEFAULT_BENCHMARK_SOURCE = "BLS"

_MAX_ID = 2**63 - 1


def to_employee_rows(records: DataFrame, as_of: date) -> DataFrame:
    """Convert typed records to employees table rows, with both audit timestamps set to the run time."""
    run_ts = run_timestamp(as_of)
    return records.select(
        *EMPLOYEE_RECORD.names, run_ts.alias("created_at"), run_ts.alias("updated_at")
    )


def get_employees_to_insert(
    target_df: DataFrame, records: DataFrame, as_of: date
) -> DataFrame:
    """Return new rows for the ids missing from ``target_df``, keeping the first record received for each id."""
    first_records = get_latest_per_key(
        records, ["employee_id"], F.bitwise_not("row_id")
    )
    return to_employee_rows(
        first_records.join(target_df, "employee_id", "left_anti"), as_of
    )


def upserted_employees(
    target_df: DataFrame, records: DataFrame, as_of: date
) -> DataFrame:
    """Return the table with the latest record per id upserted, and the ``action`` taken on every row.

    ``updated_at`` changes only when an attribute differs, so the upsert is idempotent.
    """
    attributes = F.struct(*EMPLOYEE_RECORD.names[1:])
    latest_records = get_latest_per_key(
        records, ["employee_id"], "exported_at", "row_id"
    )
    joined = target_df.select(
        "employee_id", attributes.alias("old"), "created_at", "updated_at"
    ).join(
        latest_records.select("employee_id", attributes.alias("new")),
        "employee_id",
        "full",
    )
    is_new = F.col("old").isNull()
    is_changed = F.col("old") != F.col("new")
    return joined.withColumn("kept", F.coalesce("new", "old")).select(
        "employee_id",
        "kept.*",
        F.when(is_new, run_timestamp(as_of))
        .otherwise(F.col("created_at"))
        .alias("created_at"),
        F.when(is_new | is_changed, run_timestamp(as_of))
        .otherwise(F.col("updated_at"))
        .alias("updated_at"),
        F.when(is_new, "inserted")
        .when(is_changed, "updated")
        .otherwise("unchanged")
        .alias("action"),
    )


def upsert_risk_scores(
    target_df: DataFrame, scores: DataFrame, as_of: date
) -> DataFrame:
    """Return the risk table with ``scores`` upserted. Employees without a new score keep their previous one."""
    schema = TABLES["attrition_risk"]
    values = F.struct(*schema.names[1:])
    updates = conform_to_schema(
        scores.withColumn("scored_at", run_timestamp(as_of)), schema
    )
    joined = target_df.select("employee_id", values.alias("old")).join(
        updates.select("employee_id", values.alias("new")), "employee_id", "full"
    )
    action = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    return joined.withColumn("kept", F.coalesce("new", "old")).select(
        "employee_id", "kept.*", action.alias("action")
    )


def upsert_benchmarks(target_df: DataFrame, bands: DataFrame, as_of: date) -> DataFrame:
    """Return the benchmarks table with ``bands`` upserted as national rows dated ``as_of`` and flagged ``is_new``.

    They replace the national rows with the same title and date. All other history is preserved.
    """
    if "source" not in bands.columns:
        bands = bands.withColumn("source", F.lit(DEFAULT_BENCHMARK_SOURCE))
    new_df = with_surrogate_ids(to_national_benchmarks(bands), target_df)
    new_df = new_df.withColumns(
        {"as_of_date": F.lit(as_of), "created_at": run_timestamp(as_of)}
    )
    merge_condition = (
        (F.col("job_title") == F.col("added_title"))
        & F.col("state").isNull()
        & (F.col("as_of_date") == as_of)
    )
    unchanged_df = target_df.join(
        new_df.select(F.col("job_title").alias("added_title")),
        merge_condition,
        "left_anti",
    )
    new_df = conform_to_schema(new_df, TABLES["salary_benchmarks"])
    return unchanged_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )


def drop_orphans(child_df: DataFrame, employees: DataFrame) -> DataFrame:
    """Drop the rows that reference an id missing from ``employees``.

    Orphan ids are found first, from the id column alone. If there are few, the wide rows are filtered without a shuffle.
    """
    orphan_ids = (
        child_df.select("employee_id")
        .distinct()
        .join(employees, "employee_id", "left_anti")
    )
    return (
        Lookup.measure(orphan_ids)
        .join(child_df, ["employee_id"], "left_anti")
        .select(child_df.columns)
    )


def with_surrogate_ids(df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Assign each row a unique ``id`` that is not already used in ``target_df``. The result is checkpointed."""
    numbered = number_rows(df, "id")
    return numbered.rows.withColumn(
        "id", F.col("id") + _find_free_id_offset(target_df, numbered.count)
    )


def _find_free_id_offset(target_df: DataFrame, num_ids: int) -> int:
    row_count, max_existing_id = target_df.agg(
        F.count("*"), F.zeroifnull(F.max("id"))
    ).first()
    if max_existing_id + num_ids <= _MAX_ID:
        return max_existing_id
    # Continuing from the highest id would overflow. Of row_count + 1 ranges of num_ids ids, at least one is unused.
    ranges = target_df.sparkSession.range(1, row_count + 2)
    free_ranges = ranges.join(
        target_df.selectExpr(f"id div {num_ids} as id").distinct(), "id", "left_anti"
    )
    return free_ranges.agg(F.min("id")).first()[0] * num_ids - 1

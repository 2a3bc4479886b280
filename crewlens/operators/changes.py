"""Change detection for employee records, between a roster and the stored table and across successive uploads."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crewlens.operators.ranking import get_latest_per_key, union_by_name
from crewlens.operators.skew import CHUNK_COLUMN, HotKeys
from crewlens.schemas import EMPLOYEE_RECORD, LONG
from crewlens.sources.scratch import checkpoint, checkpoint_with_metrics

ATTRIBUTES = EMPLOYEE_RECORD.names[1:]


def changed_columns(old: Column, new: Column) -> Column:
    """Return the names of the attributes that differ under null-safe comparison; empty if either struct is null."""
    changed_names = F.array(
        *(F.when(~old[name].eqNullSafe(new[name]), name) for name in sorted(ATTRIBUTES))
    )
    return F.when(
        old.isNotNull() & new.isNotNull(), F.array_compact(changed_names)
    ).otherwise(F.array())


def classify_roster_changes(roster_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Preview a migration by comparing each employee's latest roster record with the stored row."""
    latest_record = F.max_by(
        F.struct("file_name", *ATTRIBUTES),
        F.struct("landed_at", "file_name", "record_no"),
    )
    by_employee = roster_df.dropna(subset=["employee_id"]).groupBy("employee_id")
    latest_df = by_employee.agg(
        F.count("*").alias("record_count"), latest_record.alias("new")
    )
    joined_df = latest_df.join(
        stored_df.select("employee_id", F.struct(*ATTRIBUTES).alias("old")),
        "employee_id",
        "full",
    )
    old, new = F.col("old"), F.col("new")
    status = (
        F.when(new.isNull(), "only_stored")
        .when(old.isNull(), "only_in_files")
        .when(F.size("changed_columns") > 0, "changed")
        .otherwise("same")
    )
    return joined_df.withColumn("changed_columns", changed_columns(old, new)).select(
        "employee_id",
        status.alias("status"),
        F.zeroifnull("record_count").alias("record_count"),
        "new.file_name",
        "changed_columns",
    )


def build_change_history(stored_df: DataFrame, uploads_df: DataFrame) -> DataFrame:
    """Build each employee's SCD Type 2 history: the stored row, then each upload that differs from the previous one.

    Records with the same export time are deduplicated, keeping the last to arrive. Histories too large for one task
    are split into chunks, and each chunk is joined with the boundary values of its adjacent chunks.
    """
    state = F.struct(*ATTRIBUTES).alias("state")
    updates_df = get_latest_per_key(
        uploads_df, ["employee_id", "exported_at"], "row_id"
    ).select(
        "employee_id",
        state,
        F.col("exported_at").alias("valid_from"),
        F.col("row_id").alias("source_row_id"),
    )
    history_df, metrics = checkpoint_with_metrics(
        union_by_name([updates_df, stored_df.select("employee_id", state)])
    )
    hot_keys = HotKeys.find(history_df, ["employee_id"], metrics["rows"])
    versions_df = _number_versions(
        _drop_consecutive_duplicates(hot_keys.ordinary(history_df))
    )
    if hot_keys:
        versions_df = versions_df.unionByName(
            _version_hot_key_histories(
                checkpoint(hot_keys.cut(history_df, [F.col("valid_from")]))
            )
        )
    return versions_df.select(
        "employee_id",
        "version",
        "state.*",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "source_row_id",
        changed_columns(F.col("previous"), F.col("state")).alias("changed_columns"),
    )


def _version_hot_key_histories(chunks_df: DataFrame) -> DataFrame:
    keys = ["employee_id", CHUNK_COLUMN]
    employee_window = Window.partitionBy("employee_id").orderBy(CHUNK_COLUMN)
    # Safe to broadcast: there is one boundary row per chunk plus at most one per hot key, and HotKeys bounds both.
    prev_state_df = chunks_df.groupBy(keys).agg(
        F.lag(F.max_by("state", F.struct("valid_from")))
        .over(employee_window)
        .alias("before")
    )
    deduped_df = checkpoint(
        _drop_consecutive_duplicates(
            chunks_df.join(F.broadcast(prev_state_df), keys), F.col("before")
        ).drop("before")
    )
    boundaries_df = deduped_df.groupBy(keys).agg(
        (F.sum(F.count("*")).over(employee_window) - F.count("*")).alias("earlier"),
        F.lead(F.min("valid_from")).over(employee_window).alias("following"),
    )
    versions_df = _number_versions(deduped_df.join(F.broadcast(boundaries_df), keys))
    adjusted_cols = {
        "version": F.col("version") + F.col("earlier"),
        "valid_to": F.coalesce("valid_to", "following"),
    }
    return versions_df.withColumns(adjusted_cols).drop("earlier", "following")


def _drop_consecutive_duplicates(
    df: DataFrame, prev_chunk_state: Column | None = None
) -> DataFrame:
    prev_state = F.coalesce(
        F.lag("state").over(_chunk_window()), F.lit(prev_chunk_state)
    )
    return df.withColumn("previous", prev_state).filter(
        ~F.col("state").eqNullSafe(F.col("previous"))
    )


def _number_versions(df: DataFrame) -> DataFrame:
    window = _chunk_window()
    return df.withColumns(
        {
            "version": F.row_number().over(window).cast(LONG),
            "valid_to": F.lead("valid_from").over(window),
        }
    )


def _chunk_window() -> WindowSpec:
    return Window.partitionBy("employee_id", CHUNK_COLUMN).orderBy("valid_from")

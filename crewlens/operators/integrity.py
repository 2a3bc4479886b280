"""Database-style constraint checks for file-based tables: required columns, lengths, primary keys and foreign keys."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.functions.cells import is_blank, read_cell
from crewlens.functions.labels import RISK_TIERS
from crewlens.operators.ranking import union_by_name
from crewlens.operators.ratings import parse_raw_ratings
from crewlens.operators.skew import salted_join
from crewlens.schemas import (
    EMPLOYEE_RECORD,
    REQUIRED_COLUMNS,
    SCORE,
    TEXT_LIMITS,
    text_schema,
)
from crewlens.sources.scratch import create_literal_df
from crewlens.sources.tables import TableSource, require_columns

# Tables with a foreign key to employees, each with its numeric column and that column's allowed range.
CHILD_TABLES = {
    "performance_ratings": ("score", 0, 5),
    "attrition_risk": ("risk_score", 0, 1),
}

UPLOAD_METADATA_COLUMNS = ("row_id", "exported_at")


def missing_value_checks(table: str) -> dict[str, Column]:
    """Return an is-null predicate for each required column of a stored table."""
    return {f"missing_{name}": F.col(name).isNull() for name in REQUIRED_COLUMNS[table]}


def max_length_checks(columns: Sequence[str]) -> dict[str, Column]:
    """Return a predicate for each length-limited column that is true when a value exceeds the limit."""
    limited_cols = [name for name in columns if name in TEXT_LIMITS]
    return {
        f"too_long_{name}": (F.length(name) > TEXT_LIMITS[name]).eqNullSafe(True)
        for name in limited_cols
    }


def employee_constraint_checks() -> dict[str, Column]:
    """Return all constraint violation predicates for an employee record, sorted by name."""
    return dict(
        sorted(
            (
                missing_value_checks("employees")
                | max_length_checks(EMPLOYEE_RECORD.names)
            ).items()
        )
    )


def parse_employee_records(raw_df: DataFrame) -> DataFrame:
    """Parse employee records into typed columns, keeping any upload metadata and the original values in ``raw``."""
    input_cols = raw_df.columns
    typed_cols = (
        (
            read_cell(field.name)
            if field.name in input_cols
            else F.lit(None).cast(field.dataType).alias(field.name)
        )
        for field in EMPLOYEE_RECORD
    )
    return raw_df.select(
        *(name for name in UPLOAD_METADATA_COLUMNS if name in input_cols),
        *typed_cols,
        F.struct(*input_cols).alias("raw"),
    )


def validate_employee_records(raw_df: DataFrame) -> DataFrame:
    """Parse records with :func:`parse_employee_records` and add a ``violations`` array and a ``valid`` flag."""
    require_columns(
        raw_df.columns, REQUIRED_COLUMNS["employees"], "The employee upload"
    )
    checks = employee_constraint_checks()
    violations = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return parse_employee_records(raw_df).withColumns(
        {"valid": ~reduce(or_, checks.values()), "violations": violations}
    )


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the typed records that passed :func:`validate_employee_records`."""
    return validated_df.filter("valid").drop("raw", "valid", "violations")


def get_invalid_records(validated_df: DataFrame) -> DataFrame:
    """Return the raw records that failed validation, with their violations, for manual correction."""
    return validated_df.filter(~F.col("valid")).select("raw.*", "violations")


def with_key_counts(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the number of rows that share each row's ``key``; 0 for a null key."""
    counts = df.groupBy(key).agg(F.count("*").alias(output_col))
    return salted_join(df, counts, [key], "left").withColumn(
        output_col, F.zeroifnull(output_col)
    )


def rating_rejection_rules() -> dict[str, Column]:
    """Return the predicate for each rating rejection reason, in evaluation order."""
    return {
        "missing_employee_id": F.col("employee_id").isNull(),
        "unknown_employee": F.col("is_employee").isNull(),
        "missing_review_date": F.col("review_date").isNull(),
        "missing_performance": F.col("performance").isNull(),
        "performance_too_long": F.length("performance") > TEXT_LIMITS["performance"],
        "score_too_large": F.abs("score") >= 10 ** (SCORE.precision - SCORE.scale),
    }


def validate_ratings(
    raw_df: DataFrame, employees: DataFrame, reasons: Sequence[str] | None = None
) -> DataFrame:
    """Parse ratings and add an ``outcome``: the first of ``reasons`` (by default all) that applies, or ``loaded``."""
    employee_ids = employees.select("employee_id", F.lit(True).alias("is_employee"))
    reason_exprs = [
        F.when(condition, name)
        for name, condition in rating_rejection_rules().items()
        if reasons is None or name in reasons
    ]
    joined = salted_join(
        parse_raw_ratings(raw_df), employee_ids, ["employee_id"], "left"
    )
    return joined.withColumn(
        "outcome", F.coalesce(*reason_exprs, F.lit("loaded"))
    ).drop("is_employee")


def get_rejected_ratings(validated_df: DataFrame) -> DataFrame:
    """Return the raw ratings rejected by :func:`validate_ratings`, with the rejection reason."""
    return validated_df.filter(F.col("outcome") != "loaded").select("raw.*", "outcome")


def find_orphan_ids(
    child_tables: Mapping[str, DataFrame], employees: DataFrame
) -> DataFrame:
    """Return the ids in each child table that have no matching employee, with their row counts."""
    ids = union_by_name(
        df.select(F.lit(name).alias("source_table"), "employee_id")
        for name, df in child_tables.items()
    )
    id_counts = (
        ids.dropna()
        .groupBy("source_table", "employee_id")
        .agg(F.count("*").alias("row_count"))
    )
    return id_counts.join(employees, "employee_id", "left_anti").select(
        id_counts.columns
    )


def audit_tables(tables: TableSource) -> DataFrame:
    """Count the violations and rows checked for every stored table and rule."""
    employee_ids = tables.read("employees").select(
        "employee_id", F.lit(True).alias("is_employee")
    )
    reports = []
    for name, (key, *_) in REQUIRED_COLUMNS.items():
        df = tables.read(name)
        checks = _row_level_checks(name, df.columns)
        key_counts = df.groupBy(key).agg(
            F.count("*").alias("n"),
            *(F.count_if(condition).alias(rule) for rule, condition in checks.items()),
        )
        reports.append(
            _count_violations(
                name,
                key_counts,
                {
                    "duplicate_key": F.col("n") - 1,
                    **{rule: F.col(rule) for rule in checks},
                },
            )
        )
        if name in CHILD_TABLES:
            id_counts = (
                df.groupBy("employee_id")
                .agg(F.count("*").alias("n"))
                .join(employee_ids, "employee_id", "left")
            )
            reports.append(
                _count_violations(
                    name,
                    id_counts,
                    {"orphan": F.when(F.col("is_employee").isNull(), F.col("n"))},
                )
            )
    return union_by_name(reports)


def profile_parse_failures(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null, parseable and unparseable values per date or numeric column, and find the most frequent failure.

    Lenient parsing turns an unparseable value into null, which for an exit date makes a former employee look active.
    """

    def classify_value(name: str) -> Column:
        status = (
            F.when(is_blank(F.col(name)), "null")
            .when(read_cell(name).isNull(), "unreadable")
            .otherwise("readable")
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            status.alias("kind"),
            F.col(name).alias("cell"),
        )

    is_unparseable = F.col("kind") == "unreadable"
    classified = raw_df.select(F.inline(F.array(*map(classify_value, columns))))
    counts = classified.groupBy(
        "column_name", "kind", F.when(is_unparseable, F.col("cell")).alias("cell")
    ).count()
    column_names_df = create_literal_df(
        raw_df.sparkSession, zip(columns), text_schema("column_name")
    )
    totals = (
        F.sum(F.when(F.col("kind") == status, F.col("count")).otherwise(0)).alias(
            f"{status}_cells"
        )
        for status in ("null", "readable", "unreadable")
    )
    most_frequent_failure = F.min(
        F.when(is_unparseable, F.struct(-F.col("count"), "cell"))
    )["cell"].alias("commonest_unreadable")
    return (
        union_by_name([counts, column_names_df])
        .groupBy("column_name")
        .agg(*totals, most_frequent_failure)
    )


def _row_level_checks(table: str, columns: Sequence[str]) -> dict[str, Column]:
    checks = {
        "missing_required": reduce(or_, missing_value_checks(table).values()),
        "too_long": reduce(or_, max_length_checks(columns).values()),
    }
    if table in CHILD_TABLES:
        column, min_value, max_value = CHILD_TABLES[table]
        checks["out_of_range"] = ~F.col(column).between(min_value, max_value)
    if "risk_label" in columns:
        checks["unknown_label"] = ~F.col("risk_label").isin(*RISK_TIERS.values())
    return checks


def _count_violations(
    table: str, grouped_df: DataFrame, violations: Mapping[str, Column]
) -> DataFrame:
    """Return one row of totals per rule, from pre-aggregated groups whose row counts are in ``n``."""
    totals = [
        F.zeroifnull(F.sum(count)).alias(rule) for rule, count in violations.items()
    ]
    rule_counts = grouped_df.agg(
        F.zeroifnull(F.sum("n")).alias("rows_checked"), *totals
    ).unpivot("rows_checked", list(violations), "rule", "violations")
    return rule_counts.select(
        F.lit(table).alias("table_name"), "rule", "violations", "rows_checked"
    )

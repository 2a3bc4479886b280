"""Read-only queries for inspecting records before and after loading."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.functions.cells import read_cell
from crewlens.operators import changes
from crewlens.queries.snapshot import Snapshot
from crewlens.reports import records
from crewlens.schemas import EMPLOYEE_RECORD
from crewlens.sources.csv import split_records


def roster_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed records and missing, unknown or duplicate headers in each site's roster file."""
    return records.summarize_roster_errors(
        Snapshot(spark, data_dir).read("employee_files")
    )


def roster_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the roster files against the stored employees, reporting additions, removals and changed columns."""
    data = Snapshot(spark, data_dir)
    raw_roster = split_records(data.read("employee_files"), EMPLOYEE_RECORD.names)
    parsed_roster = raw_roster.withColumns(
        {name: read_cell(name) for name in EMPLOYEE_RECORD.names}
    )
    return changes.classify_roster_changes(parsed_roster, data.employees)


def employee_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 employee history, preserving the raises, transfers and exits that an upsert overwrites."""
    data = Snapshot(spark, data_dir)
    return changes.build_change_history(data.employees, data.valid_uploads)


def implausible_employee_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored employees that satisfy the constraints but have impossible dates or outlier salaries."""
    data = Snapshot(spark, data_dir)
    return records.find_implausible_records(data.employees, data.as_of)

"""Age, tenure and run timestamp expressions. None depends on the session time zone or the system clock."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewlens.functions.numbers import round_half_even
from crewlens.schemas import TIMESTAMP

DAYS_PER_YEAR = 365.25


def completed_years(start: Column, end: Column) -> Column:
    """Return the number of full years from ``start`` to ``end``, negative if the dates are reversed.

    In non-leap years the anniversary of 29 February is 1 March.
    """

    def to_yyyymmdd(date_col: Column) -> Column:
        return (
            F.year(date_col).cast("long") * 10000
            + F.month(date_col) * 100
            + F.dayofmonth(date_col)
        )

    return ((to_yyyymmdd(end) - to_yyyymmdd(start)) / 10000).cast("int")


def fractional_years(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end`` in average-length years, rounded to one decimal place."""
    return round_half_even(F.datediff(end, start) / DAYS_PER_YEAR, 1)


def employment_end_date(as_of: date) -> Column:
    """Return the end date used for tenure: ``termdate``, or ``as_of`` for active employees."""
    return F.coalesce("termdate", F.lit(as_of))


def run_timestamp(as_of: date) -> Column:
    """Return a run's audit timestamp: midnight for a date, or the wall-clock time for a ``datetime``."""
    return F.lit(as_of.isoformat()).cast(TIMESTAMP)

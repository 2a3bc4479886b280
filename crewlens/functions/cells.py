"""Lenient parsing of raw CSV cells: unparseable values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewlens.functions.text import WHITE_SPACE, strip
from crewlens.schemas import MONEY

# Missing-value markers written by spreadsheets and data tools. Only exact matches count.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_PADDING = f"[{WHITE_SPACE}]*+"
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_US_DATE = r"(\d\d)/(\d\d)/(?!0000)(\d{4})"
_NUMBER = r"-?\d+(?:\.\d+)?"


def is_blank(cell: Column) -> Column:
    """Return whether a cell is null or a null marker."""
    return cell.isNull() | cell.isin(*NULL_MARKERS)


def read_text(cell: Column) -> Column:
    """Convert null markers to null and leave other values unchanged, including whitespace and case."""
    return F.when(~cell.isin(*NULL_MARKERS), cell)


def read_id(cell: Column) -> Column:
    """Return the trimmed id, or null if blank. It stays a string to preserve leading zeros."""
    return F.nullif(strip(read_text(cell)), F.lit(""))


def read_date(cell: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date with an optional time, or a ``MM/dd/yyyy`` date. Invalid dates become null."""
    iso_pattern = _anchor_with_padding(f"({_ISO_DATE})(?: {_TIME})?")
    us_pattern = _anchor_with_padding(_US_DATE)
    return (
        F.when(cell.rlike(_anchor_pattern(_ISO_DATE)), cell)
        .when(cell.rlike(iso_pattern), F.regexp_replace(cell, iso_pattern, "$1"))
        .when(cell.rlike(us_pattern), F.regexp_replace(cell, us_pattern, "$3-$1-$2"))
        .try_cast("date")
    )


def read_number(cell: Column) -> Column:
    """Parse a plain decimal, rounded to cents. Values with currency symbols, separators or exponents become null."""
    number_text = F.when(cell.rlike(_anchor_pattern(_NUMBER)), cell).when(
        cell.rlike(_anchor_with_padding(_NUMBER)), strip(cell)
    )
    return number_text.try_cast(MONEY)


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{pattern}\z"


def _anchor_with_padding(pattern: str) -> str:
    return _anchor_pattern(_PADDING + pattern + _PADDING)


_COLUMN_PARSERS = {
    "employee_id": read_id,
    "birthdate": read_date,
    "hiredate": read_date,
    "termdate": read_date,
    "review_date": read_date,
    "salary": read_number,
    "score": read_number,
}


def read_cell(name: str) -> Column:
    """Parse the raw column ``name`` with its registered id, date or number parser, defaulting to text."""
    return _COLUMN_PARSERS.get(name, read_text)(F.col(name)).alias(name)

"""String trimming, join key normalization and display formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace. ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def loose_title(title: Column) -> Column:
    """Normalize a job title for matching by trimming and lowercasing it."""
    return F.lower(strip(title))


def full_name() -> Column:
    """Concatenate ``first_name`` and ``last_name`` with a space; null if either is null."""
    return F.concat("first_name", F.lit(" "), "last_name")


def dollars(amount: Column) -> Column:
    """Format an amount as whole dollars with thousands separators, e.g. ``$61,250``."""
    return F.concat(F.lit("$"), F.format_number(F.bround(amount, 0), 0))


def signed_percent(percent: Column) -> Column:
    """Format a percentage with a sign and one decimal place, e.g. ``-12.5%``; ``N/A`` for null."""
    return F.when(percent.isNull(), "N/A").otherwise(
        F.format_string("%+.1f%%", percent)
    )


def yes_no(flag: Column) -> Column:
    """Return ``Yes`` for true, otherwise ``No``."""
    return F.when(flag, "Yes").otherwise("No")


def report_time(timestamp: Column) -> Column:
    """Format a timestamp for reports, e.g. ``04 Apr 2026, 22:46``."""
    return F.date_format(timestamp, "dd MMM yyyy, HH:mm")

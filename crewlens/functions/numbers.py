"""Exact sums, means and rounding.

Amounts are converted to minor units (cents, hundredths of a score). Individual amounts are stored as doubles: integers
below 2**52 are exact, and their quotient is a rounding tie only if the true ratio is. Sums grow with the table, so
they use decimals. Results therefore round correctly at ties, regardless of row count or
partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewlens.schemas import MONEY_TOTAL

_INTEGER_DECIMAL_TYPE = "decimal(18,0)"

# Conservative bound on the relative error of a few floating-point operations.
_RELATIVE_ERROR = 1e-12


def to_minor_units(amount: Column, scale: int) -> Column:
    """Convert an amount with at most ``scale`` decimal places to a whole number of minor units."""
    return F.rint(amount.cast("double") * 10**scale)


def to_decimal_minor_units(amount: Column, scale: int) -> Column:
    """Like :func:`to_minor_units`, but as a decimal that stays exact when summed or multiplied by a row count."""
    return (
        to_minor_units(amount, scale).try_cast("long").try_cast(_INTEGER_DECIMAL_TYPE)
    )


def _from_minor_units(minor_units: Column, scale: int) -> Column:
    # Adding zero normalizes negative zero, which would otherwise print as "-0.0".
    return minor_units / 10**scale + 0.0


def round_half_even(value: Column, scale: int) -> Column:
    """Round a double to ``scale`` decimal places, ties to even."""
    return _from_minor_units(to_minor_units(value, scale), scale)


def rounded_ratio(
    numerator: Column, denominator: Column, scale: int, ties_to_even: bool = True
) -> Column:
    """Round a ratio of integers to ``scale`` places, ties to even or away from zero; null for a zero denominator."""
    scaled = F.try_divide(numerator.cast("double") * 10**scale, denominator)
    return _from_minor_units(
        (
            F.rint(scaled)
            if ties_to_even
            else F.signum(scaled) * F.floor(F.abs(scaled) + 0.5)
        ),
        scale,
    )


def rounded_decimal_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Like :func:`rounded_ratio` with ties to even, for integers too large to represent exactly as doubles."""
    dividend = F.abs(numerator) * 10**scale
    divisor = F.abs(F.nullif(denominator, F.lit(0)))
    # The remainder modulo twice the divisor gives both the offset from an even quotient and the rounding direction.
    remainder = dividend % (2 * divisor)
    increment = (
        F.when(2 * remainder <= divisor, 0)
        .when(2 * remainder < 3 * divisor, 1)
        .otherwise(2)
    )
    magnitude = ((dividend - remainder) / divisor).cast("double") + increment
    exact = F.signum(numerator) * F.signum(denominator) * magnitude
    # Decimal division is slow, so use it only where floating-point error could change the rounding direction.
    approx = F.try_divide(
        numerator.cast("double") * 10**scale, denominator.cast("double")
    )
    is_approx_safe = (
        F.abs(approx - F.rint(approx)) + F.abs(approx) * _RELATIVE_ERROR < 0.5
    )
    return _from_minor_units(
        F.when(is_approx_safe, F.rint(approx)).otherwise(exact), scale
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def exact_mean(amount: Column, scale: int) -> Column:
    """Aggregate amounts with at most ``scale`` decimal places into an unrounded mean, ignoring nulls."""
    return F.try_divide(
        F.sum(to_decimal_minor_units(amount, scale)).cast("double"),
        F.count(amount) * 10**scale,
    )


def rounded_mean(amount: Column, scale: int) -> Column:
    """Aggregate amounts with ``scale`` decimal places into a mean rounded to the same scale, ties to even."""
    return _from_minor_units(
        rounded_decimal_ratio(
            F.sum(to_decimal_minor_units(amount, scale)), F.count(amount), 0
        ),
        scale,
    )


def money_total(amount: Column) -> Column:
    """Aggregate amounts into a decimal sum, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def market_gap_pct(
    salary: Column, midpoint: Column, ties_to_even: bool = True
) -> Column:
    """Return a salary's percentage above the market midpoint, to one decimal place; null for a zero midpoint."""
    midpoint_cents = to_minor_units(midpoint, 2)
    return rounded_ratio(
        (to_minor_units(salary, 2) - midpoint_cents) * 100,
        midpoint_cents,
        1,
        ties_to_even,
    )

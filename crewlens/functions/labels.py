"""Employee categories used in reports: status, location, age group, pay band, risk tier and trend."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

HQ_STATE = "New York"
MARKET_TOLERANCE_PCT = 10
TREND_TOLERANCE = 0.15

# Each entry is (label, inclusive lower bound, exclusive upper bound).
AGE_GROUPS = (
    ("<25", 0, 25),
    ("25-34", 25, 35),
    ("35-44", 35, 45),
    ("45-54", 45, 55),
    ("55+", 55, 120),
)

# Category labels, keyed by the name of their count column in reports.
PAY_BANDS = {
    "below_market": "Below Market",
    "at_market": "At Market",
    "above_market": "Above Market",
    "unknown_band": "Unknown",
}
RISK_TIERS = {"high_risk": "High", "medium_risk": "Medium", "low_risk": "Low"}
TRENDS = {"improving": "Improving", "declining": "Declining", "stable": "Stable"}


@dataclass(frozen=True)
class RiskThresholds:
    """Minimum scores for the high and medium risk tiers."""

    high: float = 0.65
    medium: float = 0.35

    def __post_init__(self) -> None:
        if self.medium > self.high:
            raise ValueError("Medium risk cannot begin above high risk")


def is_active() -> Column:
    """Return whether ``termdate`` is null. An employee with a future ``termdate`` counts as terminated."""
    return F.col("termdate").isNull()


def status() -> Column:
    """Return the employment status: ``Active`` or ``Terminated``."""
    return F.when(is_active(), "Active").otherwise("Terminated")


def location(hq_state: str = HQ_STATE) -> Column:
    """Return ``HQ`` if ``state`` exactly matches ``hq_state``, otherwise ``Branch``."""
    return F.when(F.col("state") == hq_state, "HQ").otherwise("Branch")


def age_group(age: Column) -> Column:
    """Return the age group label, or null for a missing or out-of-range age."""
    return F.coalesce(
        *(
            F.when((age >= lower) & (age < upper), label)
            for label, lower, upper in AGE_GROUPS
        )
    )


def market_class(gap: Column, tolerance: float = MARKET_TOLERANCE_PCT) -> Column:
    """Classify a pay gap as below, at or above market. A null gap counts as at market."""
    return (
        F.when(gap < -tolerance, "Below Market")
        .when(gap > tolerance, "Above Market")
        .otherwise("At Market")
    )


def salary_band(gap: Column, tolerance: float = MARKET_TOLERANCE_PCT) -> Column:
    """Like :func:`market_class`, but a null gap is ``Unknown``."""
    return F.when(gap.isNull(), "Unknown").otherwise(market_class(gap, tolerance))


def risk_tier(score: Column, thresholds: RiskThresholds = RiskThresholds()) -> Column:
    """Classify a risk score as ``High``, ``Medium`` or ``Low``."""
    return (
        F.when(score >= thresholds.high, "High")
        .when(score >= thresholds.medium, "Medium")
        .otherwise("Low")
    )


def risk_color(tier: Column) -> Column:
    """Return the dashboard colour for a risk tier."""
    return (
        F.when(tier == "High", "red")
        .when(tier == "Medium", "orange")
        .otherwise("green")
    )


def trend_direction(slope: Column, tolerance: float = TREND_TOLERANCE) -> Column:
    """Classify a slope as ``Improving`` or ``Declining``, or ``Stable`` if it is null or within the tolerance."""
    return (
        F.when(slope > tolerance, "Improving")
        .when(slope < -tolerance, "Declining")
        .otherwise("Stable")
    )


def trend_arrow(direction: Column) -> Column:
    """Return the dashboard symbol for a trend direction."""
    return (
        F.when(direction == "Improving", "▲")
        .when(direction == "Declining", "▼")
        .otherwise("●")
    )


def label_counts(column: str, labels: dict[str, str]) -> list[Column]:
    """Return one count aggregate per entry in ``labels`` (e.g. :data:`PAY_BANDS`), aliased to its key."""
    return [
        F.count_if(F.col(column) == label).alias(name) for name, label in labels.items()
    ]


def status_counts() -> list[Column]:
    """Return aggregates that count ``active`` and ``terminated`` employees."""
    return [
        F.count_if(is_active()).alias("active"),
        F.count("termdate").alias("terminated"),
    ]

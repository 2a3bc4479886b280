"""Edge-case tests for column expressions."""

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from crewlens.functions import cells, dates, labels, numbers, text
from tests.helpers import create_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression's result for each (*inputs, expected) case."""

    def assert_cases(input_types, expression, cases):
        ddl = ", ".join(f"c{i} {data_type}" for i, data_type in enumerate(input_types))
        df = create_df(spark, ddl, [case[:-1] for case in cases])
        results = df.select(expression(*map(F.col, df.columns))).collect()
        assert [(*case[:-1], row[0]) for case, row in zip(cases, results)] == cases

    return assert_cases


def test_market_gap_rounds_ties_to_even_or_away_from_zero(check):
    def round_in_both_modes(salary, midpoint):
        return F.array(
            numbers.market_gap_pct(salary, midpoint),
            numbers.market_gap_pct(salary, midpoint, ties_to_even=False),
        )

    cases = [
        (112250, 100000, [12.2, 12.3]),
        (87750, 100000, [-12.2, -12.3]),
        (88270, 140000, [-37.0, -37.0]),
        (52966, 75297, [-29.7, -29.7]),
        (5, 0, [None, None]),
        (None, 5, [None, None]),
    ]
    check(["long", "long"], round_in_both_modes, cases)


def test_rounded_ratio_matches_exact_fractions(check):
    rng = random.Random(1)
    pairs = [
        (rng.randrange(-(10**12), 10**12), rng.choice([8, 40, 200, -200, 3, 10**9 + 7]))
        for _ in range(2000)
    ]
    cases = [
        (num, denom, float(round(Fraction(num, denom), 2))) for num, denom in pairs
    ]
    check(
        ["long", "long"], lambda num, denom: numbers.rounded_ratio(num, denom, 2), cases
    )


def test_market_gap_is_not_formatted_as_negative_zero(check):
    cases = [(99999, 100000, "+0.0%"), (87500, 100000, "-12.5%"), (None, 1, "N/A")]
    check(
        ["long", "long"],
        lambda salary, midpoint: text.signed_percent(
            numbers.market_gap_pct(salary, midpoint)
        ),
        cases,
    )


def test_display_formats(check):
    amounts = [
        (61250.5, "$61,250"),
        (61251.5, "$61,252"),
        (-4100.0, "$-4,100"),
        (-0.4, "$0"),
        (None, None),
    ]
    check(["double"], text.dollars, amounts)
    check(["boolean"], text.yes_no, [(True, "Yes"), (False, "No"), (None, "No")])
    check(
        ["timestamp_ntz"],
        text.report_time,
        [(datetime(2026, 4, 4, 22, 46, 40), "04 Apr 2026, 22:46")],
    )


def test_title_normalization_lowercases_and_trims_unicode_whitespace(check):
    check(
        ["string"],
        text.loose_title,
        [("\tÉLAN Clerk\xa0\u3000", "élan clerk"), (None, None)],
    )


def test_completed_years_around_anniversaries(check):
    leap_day = date(2000, 2, 29)
    cases = [
        (leap_day, date(2001, 2, 28), 0),
        (leap_day, date(2001, 3, 1), 1),
        (leap_day, date(2004, 2, 29), 4),
        (date(2001, 3, 1), leap_day, -1),
        (date(2001, 2, 28), leap_day, 0),
        (None, leap_day, None),
    ]
    check(["date", "date"], dates.completed_years, cases)


def test_fractional_years(check):
    cases = [
        (date(1990, 3, 15), date(2026, 4, 4), 36.1),
        (date(2023, 8, 1), date(2020, 1, 15), -3.5),
    ]
    check(["date", "date"], dates.fractional_years, cases)


def test_category_boundaries(check):
    ages = [
        (-0.1, None),
        (24.9, "<25"),
        (25.0, "25-34"),
        (55.0, "55+"),
        (120.0, None),
        (None, None),
    ]
    check(["double"], labels.age_group, ages)
    gaps = [
        (-10.1, "Below Market"),
        (-10.0, "At Market"),
        (10.0, "At Market"),
        (10.1, "Above Market"),
    ]
    check(["double"], labels.salary_band, [*gaps, (None, "Unknown")])
    check(["double"], labels.market_class, [*gaps, (None, "At Market")])
    check(
        ["double"],
        labels.risk_tier,
        [(0.3499, "Low"), (0.35, "Medium"), (0.6499, "Medium"), (0.65, "High")],
    )
    slopes = [
        (0.15, "Stable"),
        (0.155, "Improving"),
        (-0.155, "Declining"),
        (None, "Stable"),
    ]
    check(["double"], labels.trend_direction, slopes)


def test_risk_thresholds_are_configurable(check):
    thresholds = labels.RiskThresholds(high=0.2, medium=0.1)
    check(
        ["double"],
        lambda score: labels.risk_tier(score, thresholds),
        [(0.2, "High"), (0.1, "Medium"), (0.09, "Low")],
    )


def test_parses_ids_and_text(check):
    check(
        ["string"],
        cells.read_id,
        [
            (" 007\t", "007"),
            ("N/A", None),
            (" N/A", "N/A"),
            ("\xa0", None),
            (None, None),
        ],
    )
    check(
        ["string"],
        cells.read_text,
        [(" x ", " x "), ("None", None), ("none", "none"), ("", None)],
    )


def test_parses_dates(check):
    valid = [
        "2020-02-29",
        " 2020-02-29\n",
        "2020-02-29 23:59:59",
        "02/29/2020",
        "\xa002/29/2020 ",
    ]
    invalid = [
        "2021-02-29",
        "2020-2-29",
        "29/02/2020",
        "2020-02-29T00:00:00",
        "2020-02-29 24:00:00",
        "0000-01-01",
    ]
    cases = [(cell, date(2020, 2, 29)) for cell in valid] + [
        (cell, None) for cell in [*invalid, "2020", None]
    ]
    check(["string"], cells.read_date, cases)


def test_parses_numbers(check):
    valid = [
        ("1.005", "1.01"),
        ("-1.005", "-1.01"),
        (" 0042\t", "42"),
        ("0." + "4" * 60, "0.44"),
        ("0" * 60, "0"),
    ]
    invalid = [
        "9999999999.995",
        "1" * 60,
        "$5",
        "1,000",
        "1e3",
        "+1",
        ".5",
        "5.",
        "٤",
        "NaN",
    ]
    cases = [(cell, Decimal(value)) for cell, value in valid] + [
        (cell, None) for cell in invalid
    ]
    check(["string"], cells.read_number, cases)


def test_decimal_ratio_rounds_exactly_beyond_double_precision(check):
    divisor = 200 * (2**60 + 1)
    pairs = [
        (odd * divisor // 200 + offset, divisor)
        for odd in (1, 201, 203, -201, -203)
        for offset in (-1, 0, 1)
    ]
    cases = [
        (Decimal(num), Decimal(denom), float(round(Fraction(num, denom), 2)))
        for num, denom in pairs
    ]
    cases += [
        (Decimal(3), Decimal(-200), -0.02),
        (Decimal(1), Decimal(0), None),
        (None, Decimal(1), None),
    ]
    check(
        ["decimal(38,0)", "decimal(28,0)"],
        lambda num, denom: numbers.rounded_decimal_ratio(num, denom, 2),
        cases,
    )


def test_mean_is_exact_when_sum_exceeds_double_precision(spark):
    amounts_df = spark.range(40_000).selectExpr(
        "if(id % 2 = 0, 9999999999.97, 9999999999.98) AS amount"
    )
    means = (
        mean_fn(F.col("amount"), 2)
        for mean_fn in (numbers.rounded_mean, numbers.exact_mean)
    )
    assert tuple(amounts_df.coalesce(1).agg(*means).first()) == (
        9999999999.98,
        9999999999.975,
    )


def test_decimal_division_is_used_only_near_rounding_ties(spark, check):
    pairs = [
        (odd * 10**exp + offset, 200 * 10**exp)
        for odd in (-3, 1, 3)
        for exp in range(22)
        for offset in (-1, 0, 1)
    ]
    cases = [
        (Decimal(num), Decimal(denom), float(round(Fraction(num, denom), 2)))
        for num, denom in pairs
    ]
    check(
        ["decimal(38,0)", "decimal(28,0)"],
        lambda num, denom: numbers.rounded_decimal_ratio(num, denom, 2),
        cases,
    )
    # Scaling this numerator by 100 would overflow the decimal type.
    non_tie_cases = [(Decimal(10**37), Decimal(3 * 10**36), 3.33)]
    check(
        ["decimal(38,0)"] * 2,
        lambda num, denom: numbers.rounded_decimal_ratio(num, denom, 2),
        non_tie_cases,
    )

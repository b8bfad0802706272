import math
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from claimtally.functions import bands
from claimtally.functions.dates import month_label, shift_month
from claimtally.functions.ratios import percent, rounded_percent_gap, rounded_ratio
from claimtally.functions.statistics import log_rising_factorial, wilson_limits
from claimtally.functions.text import normal_form
from tests.datasets import day
from tests.helpers import frame, rows


def round_half_away_from_zero(value: Fraction) -> float:
    return math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)), value) / 100


def test_rounding_matches_exact_fractions(spark):
    pairs = [
        (n, d) for n in range(-60, 61) for d in (-200, -8, 3, 7, 8, 40, 200, 400, 1000)
    ]
    just_below_midpoint = (5 * 10**15 - 1, 10**18)
    just_above_midpoint = (5 * 10**15 + 1, 10**18)
    pairs += [just_below_midpoint, just_above_midpoint]
    result = frame(spark, "n bigint, d bigint", pairs).select(
        rounded_ratio("n", "d"), rounded_ratio("n", "d", half_even=True)
    )
    assert rows(result) == [
        (round_half_away_from_zero(Fraction(n, d)), float(round(Fraction(n, d), 2)))
        for n, d in pairs
    ]


def test_ratio_is_null_for_zero_denominator_or_null_operand(spark):
    operands = frame(spark, "n bigint, d bigint", [(1, 0), (1, None), (None, 2)])
    result = operands.select(
        percent("n", "d"),
        rounded_ratio("n", "d"),
        rounded_ratio("n", "d", half_even=True),
    )
    assert set(rows(result)) == {(None, None, None)}


def test_small_negative_ratio_does_not_round_to_negative_zero(spark):
    assert (
        str(spark.range(1).select(rounded_ratio(lit(-1), lit(1000))).first()[0])
        == "0.0"
    )


def test_percent_gap_rounds_after_subtraction_even_for_large_counts(spark):
    counts = [
        (1, 3, 1, 6),
        (1, 8, 2499, 20000),
        (9 * 10**11, 2 * 10**13, 10**12, 3 * 10**13),
    ]
    result = frame(spark, "a bigint, b bigint, c bigint, d bigint", counts).select(
        rounded_percent_gap(*"abcd")
    )
    assert rows(result) == [(16.67,), (0.01,), (1.17,)]


def test_price_bands_include_their_lower_bound(spark):
    cases = {
        "-0.01": (0, None),
        "0": (0, 0),
        "499.99": (0, 0),
        "500": (1, 1),
        "999.99": (1, 1),
        "1000": (2, 2),
        "1499.99": (2, 2),
        "1500": (3, 3),
        None: (3, None),
    }
    prices = frame(
        spark, "price decimal(10,2)", [(price and Decimal(price),) for price in cases]
    )
    assert rows(
        prices.select(bands.catalog_price_band(), bands.strict_price_band())
    ) == list(cases.values())


def test_exact_and_calendar_age_bands_differ_for_month_end_launch(spark):
    expected_bands = {
        "2020-06-30": (None, None),
        "2020-07-01": (None, 0),
        "2020-08-30": (None, 0),
        "2020-08-31": (0, 0),
        "2021-02-27": (0, 1),
        "2021-02-28": (1, 1),
        "2021-08-30": (1, 2),
        "2021-08-31": (2, 2),
        "2022-02-27": (2, 3),
        "2022-02-28": (3, 3),
        None: (None, None),
    }
    sales = frame(
        spark,
        "sale_date date, launch_date date",
        [(day(d), day("2020-08-31")) for d in expected_bands],
    )
    assert rows(
        sales.select(bands.exact_age_band(), bands.calendar_age_band())
    ) == list(expected_bands.values())


def test_month_arithmetic(spark):
    dates = frame(
        spark, "d date", [(day("1900-01-01"),), (day("2024-12-31"),), (None,)]
    )
    assert rows(dates.select(month_label("d"))) == [("1900-01",), ("2024-12",), (None,)]
    assert shift_month(day("2024-01-31"), -1) == day("2023-12-01")
    assert shift_month(day("2024-12-05"), 13) == day("2026-01-01")


def test_normal_form_preserves_accents_and_normalises_unicode(spark):
    labels = frame(
        spark, "label string", [("  RE\u0301PARE\u0301  vite ",), ("Repare\tvite",)]
    )
    assert rows(labels.select(normal_form(col("label")))) == [
        ("réparé vite",),
        ("repare\tvite",),
    ]


def test_log_rising_factorial_equals_sum_of_logs(spark):
    cases = [
        (start, steps)
        for start in (1e-4, 0.3, 1.0, 12.5, 4e4)
        for steps in (0, 1, 7, 5000)
    ]
    result = frame(spark, "a double, n bigint", cases).select(
        log_rising_factorial(col("a"), col("n"))
    )
    expected = [
        math.fsum(math.log(start + step) for step in range(steps))
        for start, steps in cases
    ]
    assert [value for (value,) in rows(result)] == pytest.approx(
        expected, rel=1e-12, abs=1e-11
    )


def test_wilson_limits(spark):
    counts = frame(spark, "k bigint, n bigint", [(81, 263), (0, 20), (29, 29)])
    limits = rows(counts.select(*wilson_limits(col("k"), col("n"), 1.96)))
    assert limits[0] == pytest.approx((0.2553, 0.3662), abs=1e-4)
    assert limits[1] == (0.0, pytest.approx(0.1611, abs=1e-4))
    assert limits[2] == (pytest.approx(0.8830, abs=1e-4), 1.0)

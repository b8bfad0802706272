"""Percentages and rounding. Every ratio is null when its denominator is null or zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    col,
    nullifzero,
    try_divide,
    when,
)

ColumnOrName = Column | str

# Wide enough for the product of two counts, and exact for monetary amounts.
_EXACT = "decimal(38,2)"


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``100 * part / total``, unrounded. Dividing only once ensures equal fractions give equal doubles."""
    return try_divide(
        (as_column(part) * 100).cast("double"), as_column(total).cast("double")
    )


def growth_percent(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the unrounded percentage change from ``previous`` to ``current``."""
    return percent(as_column(current) - as_column(previous), previous)


def rounded_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    places: int = 2,
    *,
    half_even: bool = False,
) -> Column:
    """Divide counts or monetary amounts with exact rounding: half away from zero, or optionally half to even.

    Double or decimal division followed by ``round`` rounds twice, which can push a value across the
    midpoint. Integer division instead truncates the quotient to one extra digit, which determines the
    rounding direction.
    """
    scale_factor = 10 ** (places + 1)
    scaled_numerator = as_column(numerator).cast(_EXACT) * scale_factor
    divisor = nullifzero(as_column(denominator).cast(_EXACT))
    quotient = call_function("div", scaled_numerator, divisor)
    rounded = F.round(quotient, -1)
    if half_even:
        rounded = when(scaled_numerator % divisor == 0, bround(quotient, -1)).otherwise(
            rounded
        )
    return rounded / scale_factor


def rounded_percent(part: ColumnOrName, total: ColumnOrName, places: int = 2) -> Column:
    """Return ``100 * part / total`` with exact rounding, half away from zero."""
    return rounded_ratio(as_column(part).cast(_EXACT) * 100, total, places)


def rounded_growth_percent(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change, rounded to two decimals. Inputs must have at most two decimal places."""
    return rounded_percent(
        as_column(current).cast(_EXACT) - as_column(previous).cast(_EXACT), previous
    )


def rounded_percent_gap(
    part: ColumnOrName,
    total: ColumnOrName,
    other_part: ColumnOrName,
    other_total: ColumnOrName,
) -> Column:
    """Subtract two count ratios over a common denominator, then round the percentage-point difference."""
    part, total, other_part, other_total = (
        as_column(count).cast("decimal(19,0)")
        for count in (part, total, other_part, other_total)
    )
    return rounded_percent(part * other_total - other_part * total, total * other_total)

"""Price and product-age bands.

The management reports and the exported risk scores band the same columns by different rules. They cover
different populations, so each rule has its own function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import add_months, coalesce, col, get, lit, when

from claimtally.functions.dates import calendar_months_between

# Inclusive lower bounds of bands 1 to 3, and the report labels for bands 0 to 3.
PRICE_THRESHOLDS = (500, 1000, 1500)
PRICE_LABELS = ("Under 500", "500-999", "1000-1499", "1500+")
DOLLAR_PRICE_LABELS = ("Under $500", "$500-$999", "$1,000-$1,499", "$1,500+")
AGE_THRESHOLDS_MONTHS = (6, 12, 18)
AGE_LABELS = ("0-6 Months", "6-12 Months", "12-18 Months", "18+ Months")


def _bucketize(value: Column, thresholds: Sequence[Column | int]) -> Column:
    """Return the number of thresholds the value meets or exceeds, or null for a null value."""
    return sum((value >= threshold).cast("int") for threshold in thresholds)


def band_label(band: str | Column, labels: Sequence[str]) -> Column:
    """Return the label for a band index, or null for a null band."""
    return get(lit(list(labels)), band)


def catalog_price_band() -> Column:
    """Return the ``price`` band (0-3), assigning negative prices to band 0 and null prices to band 3."""
    return coalesce(
        _bucketize(col("price"), PRICE_THRESHOLDS), lit(len(PRICE_THRESHOLDS))
    )


def strict_price_band() -> Column:
    """Return the ``price`` band (0-3), or null if the price is null or negative."""
    return when(col("price") >= 0, _bucketize(col("price"), PRICE_THRESHOLDS))


def exact_age_band() -> Column:
    """Return the product-age band (0-3) on ``sale_date`` with day precision, or null before ``launch_date``."""
    threshold_dates = [
        add_months("launch_date", months) for months in AGE_THRESHOLDS_MONTHS
    ]
    sale_date = col("sale_date")
    return when(sale_date >= col("launch_date"), _bucketize(sale_date, threshold_dates))


def calendar_age_band(sale_date_col: str = "sale_date") -> Column:
    """Return the product-age band (0-3) by calendar month. ``sale_date_col`` holds the sale date or month.

    Sales in the month before launch fall in band 0; earlier sales get null.
    """
    age_months = calendar_months_between(sale_date_col, "launch_date")
    return when(age_months >= -1, _bucketize(age_months, AGE_THRESHOLDS_MONTHS))

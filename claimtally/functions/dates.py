"""Calendar arithmetic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    lit,
    sequence,
    substring_index,
    transform,
    trunc,
)

from claimtally.functions.ratios import ColumnOrName


def month_start(date_col: ColumnOrName) -> Column:
    return trunc(date_col, "month")


def month_label(date_col: ColumnOrName) -> Column:
    """Format the month as ``yyyy-MM``. Truncating the date string avoids time zone conversion."""
    return substring_index(month_start(date_col).cast("string"), "-", 2)


def month_ordinal(date_col: ColumnOrName) -> Column:
    """Return a month index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def calendar_months_between(end_date: ColumnOrName, start_date: ColumnOrName) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return month_ordinal(end_date) - month_ordinal(start_date)


def months_spanning(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return an array of month starts from the month of ``start_date`` to that of ``end_date``, inclusive."""
    # Use integer offsets: a date sequence goes through the session time zone and can lose a month to a DST change.
    offsets = sequence(lit(0), calendar_months_between(end_date, start_date))
    return transform(
        offsets, lambda offset: add_months(month_start(start_date), offset)
    )


def shift_month(base_date: date, months: int) -> date:
    """Shift ``base_date`` by ``months`` and return the first day of the resulting month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(year, month + 1, 1)

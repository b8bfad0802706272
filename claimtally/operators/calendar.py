"""Gap filling for monthly time series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    lead,
    lit,
    when,
    zeroifnull,
)

from claimtally.functions.dates import months_spanning


def fill_months(
    series: DataFrame, key: str, month_col: str, end_date: date
) -> DataFrame:
    """Return a row per key and month, from the key's first month through the month of ``end_date``.

    ``series`` must have at most one row per key and month, and none after ``end_date``. All other columns
    are treated as measures, with missing months and nulls filled with zero. Each row is exploded to cover
    the gap that follows it, which avoids joining a calendar table.
    """
    next_month = lead(month_col).over(Window.partitionBy(key).orderBy(month_col))
    is_original_month = col("filled_month") == col(month_col)
    measure_cols = [name for name in series.columns if name not in (key, month_col)]
    return (
        series.withColumn("until", coalesce(add_months(next_month, -1), lit(end_date)))
        .withColumn("filled_month", explode(months_spanning(month_col, "until")))
        .select(
            key,
            col("filled_month").alias(month_col),
            *[
                zeroifnull(when(is_original_month, col(name))).alias(name)
                for name in measure_cols
            ],
        )
    )

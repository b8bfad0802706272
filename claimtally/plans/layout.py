"""Partitioned and bucketed storage layouts for the sales table.

Partitioning by month enables partition pruning and single-month overwrites. Bucketing by sale id lets claims
be joined to sales without shuffling the sales.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from claimtally.functions.dates import month_label
from claimtally.operators.portfolio import Portfolio, Source
from claimtally.reports.profile import table_row_counts
from claimtally.schema import SALES, TABLES, Table
from claimtally.sources.editions import Edition, OutputFolder

_TABLE = "sales_by_month"
_UNDATED = "undated"


def _month_partition_label(day: date | None) -> str:
    return day.isoformat()[:7] if day else _UNDATED


class MonthlySales:
    """A published sales table partitioned by sale month, with a separate partition for null sale dates."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self._output = OutputFolder(spark, output_dir)

    def write(self, sales: DataFrame) -> None:
        """Overwrite the whole table."""
        with self._output.publish() as edition:
            edition.write_partitions(_TABLE, self._by_month(sales), "sale_month")

    def rewrite_month(self, sales: DataFrame, month: date | None) -> None:
        """Overwrite one month's partition with the matching ``sales``. ``None`` selects the undated partition."""
        if month is None:
            in_partition = col("sale_date").isNull()
        else:
            in_partition = col("sale_date").between(
                month.replace(day=1), F.last_day(lit(month))
            )
        with self._output.publish() as edition:
            df = self._by_month(sales.filter(in_partition))
            edition.write_partitions(
                _TABLE,
                df,
                "sale_month",
                keep=lambda label: label != _month_partition_label(month),
            )

    def read(self) -> DataFrame:
        return self._output.read(_TABLE)

    def read_period(self, first_day: date, last_day: date | None = None) -> DataFrame:
        """Read sales in an inclusive date range. Only overlapping month partitions are listed or opened."""

        def overlaps_period(label: str) -> bool:
            if label == _UNDATED:
                return False
            month = tuple(map(int, label.rsplit("-", 1)))
            is_after_period = last_day is not None and month > (
                last_day.year,
                last_day.month,
            )
            return month >= (first_day.year, first_day.month) and not is_after_period

        sales = self._output.read(_TABLE, only=overlaps_period).filter(
            col("sale_date") >= first_day
        )
        return sales.filter(col("sale_date") <= last_day) if last_day else sales

    @staticmethod
    def _by_month(sales: DataFrame) -> DataFrame:
        """Add ``sale_month`` and rebalance on it, so small months get one file and large ones span many tasks."""
        label = coalesce(month_label("sale_date"), lit(_UNDATED))
        return sales.select(*SALES.columns, label.alias("sale_month")).hint(
            "rebalance", "sale_month"
        )


def publish_sales_by_month(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    since: date = date(2023, 1, 1),
) -> DataFrame:
    """Publish deduplicated sales partitioned by month, and return per-store totals from ``since`` onwards."""
    table = MonthlySales(spark, output_dir)
    table.write(Portfolio.of(spark, source).distinct(SALES))
    return (
        table.read_period(since)
        .groupBy("store_id")
        .agg(count("*").alias("transactions"), F.sum("quantity").alias("units_sold"))
    )


def publish_table(edition: Edition, table: Table, rows: DataFrame) -> DataFrame:
    """Write one of the five tables, bucketing sales by key for faster reports. ``rows`` must have unique keys."""
    return (
        edition.write_bucketed(table.name, rows, table.key)
        if table is SALES
        else edition.write(table.name, rows)
    )


def publish_bucketed_tables(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Publish the five deduplicated tables, with sales bucketed by id, and return their row counts.

    Sales are shuffled once here, so reports that use the output folder as their source avoid that shuffle.
    Claims are not bucketed, because a placeholder sale id would skew one bucket.
    ``buckets`` defaults to the output's existing bucket count, or else the session's shuffle partition count.
    """
    portfolio = Portfolio.of(spark, source)
    output = OutputFolder(spark, output_dir)
    with output.publish() as edition:
        edition.write_all(
            {
                table.name: portfolio.distinct(table)
                for table in TABLES
                if table is not SALES
            }
        )
        edition.write_bucketed(SALES.name, portfolio.sales, SALES.key, buckets)
    return table_row_counts(spark, output.path)

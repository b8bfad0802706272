"""Upsert a delivery into existing tables.

The latest valid record for each key is applied, no rows are deleted, and foreign key checks are left to the
audit. Merges are idempotent. Pass the output folder of a load as both ``source`` and ``output_dir``
to update its tables in place: readers see the old table until the new one is complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from claimtally.operators.portfolio import Portfolio, Source
from claimtally.operators.totals import totals
from claimtally.operators.upsert import get_latest_records, upsert
from claimtally.plans.layout import publish_table
from claimtally.schema import MONEY, PRODUCTS, SALES, Table
from claimtally.sources.deliveries import (
    Dataset,
    Delivery,
    invalid_lines,
    valid_records,
)
from claimtally.sources.editions import OutputFolder
from claimtally.sources.storage import cached


@contextmanager
def _read_delivery_changes(
    spark: SparkSession, dataset: Dataset, table: Table
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the latest valid record per key and the invalid lines, caching the records to read the files once."""
    with cached(Delivery.of(spark, dataset).records(table)) as records:
        yield get_latest_records(valid_records(records), table), invalid_lines(records)


def merge_sales_deliveries(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    dataset: Dataset | None = None,
) -> DataFrame:
    """Upsert new and corrected sales from the files in ``dataset``, which defaults to ``source``.

    Publishes ``store_sales``, bucketed by id and with each sale's ``merge_action``, and ``invalid_sales_lines``.
    """
    existing_sales = Portfolio.of(spark, source).sales
    with (
        _read_delivery_changes(spark, dataset or source, SALES) as (changes, invalid),
        OutputFolder(spark, output_dir).publish() as edition,
    ):
        publish_table(
            edition, SALES, upsert(existing_sales, changes, SALES).drop("before")
        )
        edition.write("invalid_sales_lines", invalid)
    return edition.read(SALES.name)


def merge_product_catalog(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    dataset: Dataset | None = None,
) -> DataFrame:
    """Upsert the product catalog, and return the effect of price changes on each product's historical revenue.

    All historical sales are valued at the current price, so a price change affects every revenue report.
    Publishes ``products``, ``catalog_changes`` and ``invalid_product_lines``.
    """
    portfolio = Portfolio.of(spark, source)
    product_totals = totals(portfolio.volume("product_id"), "product_id")
    revenue_change = col("units_sold") * (col("price") - col("old_price"))
    with (
        _read_delivery_changes(spark, dataset or source, PRODUCTS) as (
            changes,
            invalid,
        ),
        OutputFolder(spark, output_dir).publish() as edition,
    ):
        merged = upsert(portfolio.products, changes, PRODUCTS)
        catalog_changes = merged.join(product_totals, "product_id", "left").select(
            *PRODUCTS.columns,
            "merge_action",
            col("before.price").alias("old_price"),
            zeroifnull("units_sold").alias("units_sold"),
        )
        edition.write_all(
            {
                PRODUCTS.name: merged.select(PRODUCTS.columns),
                "catalog_changes": catalog_changes.withColumn(
                    "revenue_change", revenue_change.cast(MONEY)
                ),
                "invalid_product_lines": invalid,
            }
        )
    return edition.read("catalog_changes")

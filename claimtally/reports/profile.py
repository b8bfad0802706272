"""Data profiling reports on the raw tables, including duplicate and orphaned rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc, lit, year, zeroifnull

from claimtally.functions.ratios import rounded_percent, rounded_ratio
from claimtally.operators.portfolio import Portfolio, Source
from claimtally.operators.totals import combine_single_rows, union_by_name
from claimtally.schema import SALES, TABLES, WARRANTY, Table


def _row_count(rows: DataFrame, alias: str) -> DataFrame:
    return rows.agg(count("*").alias(alias))


def _sale_count() -> Column:
    return zeroifnull(F.sum("sales_exposure"))


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw rows in each of the five tables."""
    portfolio = Portfolio.of(spark, source)

    def count_rows(table: Table) -> DataFrame:
        table_name = lit(table.name).alias("table_name")
        if table is SALES:
            return portfolio.stored_volume().agg(
                table_name, _sale_count().alias("record_count")
            )
        return portfolio.stored(table).agg(table_name, count("*").alias("record_count"))

    return union_by_name(map(count_rows, TABLES))


def stores_per_country(spark: SparkSession, source: Source) -> DataFrame:
    """Count stores per country, sorted by descending count."""
    stores = Portfolio.of(spark, source).stores
    counts = stores.groupBy("country").agg(count("*").alias("store_count"))
    return counts.orderBy(desc("store_count"), asc_nulls_last("country"))


def stores_by_location(spark: SparkSession, source: Source) -> DataFrame:
    """Count stores by country and city, with the country total on each row."""
    stores = Portfolio.of(spark, source).stores
    return (
        stores.groupBy("country", "city")
        .agg(count("*").alias("store_count"))
        .withColumn(
            "country_store_count",
            F.sum("store_count").over(Window.partitionBy("country")),
        )
        .orderBy(asc_nulls_last("country"), desc("store_count"), asc_nulls_last("city"))
    )


def catalog_size(spark: SparkSession, source: Source) -> DataFrame:
    """Return the product and category counts in one row."""
    portfolio = Portfolio.of(spark, source)
    return combine_single_rows(
        _row_count(portfolio.products, "total_products"),
        _row_count(portfolio.categories, "total_categories"),
    )


def products_per_category(spark: SparkSession, source: Source) -> DataFrame:
    """Count products per category name, including empty categories."""
    portfolio = Portfolio.of(spark, source)
    return (
        portfolio.categories.join(portfolio.products, "category_id", "left")
        .groupBy("category_name")
        .agg(count("product_id").alias("product_count"))
        .orderBy(desc("product_count"), asc_nulls_last("category_name"))
    )


def price_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the minimum, maximum and mean catalog price."""
    return Portfolio.of(spark, source).products.agg(
        F.min("price").alias("minimum_price"),
        F.max("price").alias("maximum_price"),
        rounded_ratio(F.sum("price"), count("price")).alias("average_price"),
    )


def launches_per_year(spark: SparkSession, source: Source) -> DataFrame:
    """Count product launches per calendar year. Products without a launch date are grouped under a null year."""
    products = Portfolio.of(spark, source).products
    return (
        products.groupBy(year("launch_date").alias("launch_year"))
        .agg(count("*").alias("products_launched"))
        .orderBy(asc_nulls_last("launch_year"))
    )


def sales_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw transaction count, total units sold and mean of the non-null quantities."""
    sales = Portfolio.of(spark, source).stored_volume()
    return sales.agg(
        _sale_count().alias("total_transactions"),
        F.sum("units_sold").alias("total_units_sold"),
        rounded_ratio(F.sum("units_sold"), F.sum("sales_with_quantity")).alias(
            "avg_units_per_transaction"
        ),
    )


def sales_per_year(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate raw transactions and units by calendar year. Undated rows are grouped under a null year."""
    sales = Portfolio.of(spark, source).stored_volume("sale_year")
    return (
        sales.groupBy("sale_year")
        .agg(
            _sale_count().alias("transactions"), F.sum("units_sold").alias("units_sold")
        )
        .orderBy(asc_nulls_last("sale_year"))
    )


def claim_total(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw claim rows."""
    return _row_count(
        Portfolio.of(spark, source).stored(WARRANTY), "total_warranty_claims"
    )


def claims_by_repair_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count raw claims per repair status, with their share of all claims.

    The status is free text with unbounded cardinality, so the total uses a scalar subquery instead of a window.
    """
    portfolio = Portfolio.of(spark, source)
    return (
        portfolio.stored(WARRANTY)
        .groupBy("repair_status")
        .agg(count("*").alias("claim_count"))
        .withColumn(
            "percentage_of_claims",
            rounded_percent("claim_count", claim_total(spark, portfolio).scalar()),
        )
        .orderBy(desc("claim_count"), asc_nulls_last("repair_status"))
    )

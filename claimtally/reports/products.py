"""Product sales reports: revenue, best sellers, price segments and product age. Revenue uses current prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_first,
    lag,
    max_by,
    row_number,
    zeroifnull,
)

from claimtally.functions.bands import (
    AGE_LABELS,
    DOLLAR_PRICE_LABELS,
    band_label,
    catalog_price_band,
)
from claimtally.functions.ratios import (
    percent,
    rounded_growth_percent,
    rounded_percent,
    rounded_ratio,
)
from claimtally.operators.portfolio import Portfolio, Source
from claimtally.operators.totals import combine_single_rows, totals, with_revenue
from claimtally.schema import WARRANTY


def kpi_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of KPIs: sales, units, revenue, claims and the latest year-over-year revenue growth.

    Only sales of catalog products are counted, but claims are counted with or without a matching sale.
    The latest year is used even if it is incomplete.
    """
    portfolio = Portfolio.of(spark, source)
    product_years = totals(
        portfolio.volume("product_id", "sale_year"), "product_id", "sale_year"
    )
    yearly_totals = totals(
        with_revenue(product_years.join(portfolio.products, "product_id")), "sale_year"
    )
    # Undated sales count toward the totals, but are partitioned separately so lag() never uses them as a prior year.
    yoy_window = Window.partitionBy(col("sale_year").isNull()).orderBy("sale_year")
    yoy_growth = rounded_growth_percent("revenue", lag("revenue").over(yoy_window))
    sales_kpis = yearly_totals.withColumn("growth", yoy_growth).agg(
        zeroifnull(F.sum("sales_exposure")).alias("total_sales"),
        F.sum("units_sold").alias("total_units_sold"),
        F.sum("revenue").alias("total_revenue"),
        F.max("sale_year").alias("most_recent_year"),
        max_by("growth", "sale_year").alias("most_recent_yoy_revenue_growth_pct"),
    )
    claim_kpis = portfolio.distinct(WARRANTY, "claim_id").agg(
        count("*").alias("total_warranty_claims")
    )
    return combine_single_rows(sales_kpis, claim_kpis).select(
        "total_sales",
        "total_units_sold",
        "total_revenue",
        "total_warranty_claims",
        rounded_percent("total_warranty_claims", "total_sales").alias(
            "overall_warranty_claim_rate"
        ),
        "most_recent_year",
        "most_recent_yoy_revenue_growth_pct",
    )


def yearly_trade(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales, units, revenue and claims by sale year. Undated sales are grouped under a null year."""
    portfolio = Portfolio.of(spark, source)
    product_years = totals(
        portfolio.experience("product_id", "sale_year"), "product_id", "sale_year"
    )
    return (
        totals(with_revenue(portfolio.with_product(product_years)), "sale_year")
        .select(
            "sale_year",
            col("sales_exposure").alias("transactions"),
            "units_sold",
            "revenue",
            "claims",
        )
        .orderBy(asc_nulls_last("sale_year"))
    )


def category_revenue_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per category name and its share of total revenue from categorised products."""
    portfolio = Portfolio.of(spark, source)
    products = portfolio.with_catalog(
        totals(portfolio.volume("product_id"), "product_id")
    )
    return (
        totals(with_revenue(products.filter("known_category")), "category_name")
        .select(
            "category_name",
            col("revenue").alias("total_revenue"),
            rounded_percent(
                "revenue", F.sum("revenue").over(Window.partitionBy())
            ).alias("revenue_percentage"),
        )
        .orderBy(desc_nulls_first("total_revenue"), "category_name")
    )


def _aggregate_by_country_product(portfolio: Portfolio, sales: DataFrame) -> DataFrame:
    country_product_totals = totals(
        sales.join(portfolio.stores, "store_id"), "country", "product_id"
    )
    return country_product_totals.join(portfolio.products, "product_id")


def top_products_by_country(
    spark: SparkSession, source: Source, *, top: int = 3
) -> DataFrame:
    """Return each country's top products by units sold, breaking ties by ascending product ID."""
    portfolio = Portfolio.of(spark, source)
    rank_window = Window.partitionBy("country").orderBy(
        desc_nulls_first("units_sold"), "product_id"
    )
    return (
        _aggregate_by_country_product(
            portfolio, portfolio.volume("store_id", "product_id")
        )
        .select(
            "country",
            "product_id",
            "product_name",
            col("units_sold").alias("total_units_sold"),
            row_number().over(rank_window).alias("product_rank"),
        )
        .filter(col("product_rank") <= top)
        .orderBy(asc_nulls_last("country"), "product_rank")
    )


def product_revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products by revenue within each country and compute the cumulative revenue share.

    Only positive quantities and prices are included, so the share increases monotonically to 100%.
    """
    portfolio = Portfolio.of(spark, source)
    sales = portfolio.volume("store_id", "product_id", "quantity").filter(
        col("quantity") > 0
    )
    products = with_revenue(
        _aggregate_by_country_product(portfolio, sales).filter(col("price") > 0)
    )
    country_window = Window.partitionBy("country")
    rank_window = country_window.orderBy(desc("revenue"), "product_id")
    return products.select(
        "country",
        "product_id",
        "revenue",
        row_number().over(rank_window).alias("revenue_rank"),
        percent(
            F.sum("revenue").over(rank_window), F.sum("revenue").over(country_window)
        ).alias("cumulative_share_pct"),
    )


def price_segment_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return product count, units per product and claim rate by price segment, including unsold products."""
    portfolio = Portfolio.of(spark, source)
    product_totals = totals(portfolio.experience("product_id"), "product_id")
    return (
        portfolio.products.join(product_totals, "product_id", "left")
        .groupBy(catalog_price_band().alias("price_segment"))
        .agg(
            count("*").alias("product_count"),
            rounded_ratio(zeroifnull(F.sum("units_sold")), count("*")).alias(
                "avg_units_sold"
            ),
            zeroifnull(F.sum("claims")).alias("warranty_claims"),
            rounded_percent(F.sum("claims"), F.sum("sales_exposure")).alias(
                "warranty_claim_rate"
            ),
        )
        .orderBy("price_segment")
        .withColumn("price_segment", band_label("price_segment", DOLLAR_PRICE_LABELS))
    )


def lifecycle_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales volume by product age at the sale date, excluding pre-launch sales."""
    sales = Portfolio.of(spark, source).volume("product_id", "age_band")
    return (
        totals(sales, col("age_band").alias("lifecycle_stage"), "product_id")
        .dropna(subset="lifecycle_stage")
        .groupBy("lifecycle_stage")
        .agg(
            count("*").alias("products"),
            F.sum("sales_exposure").alias("sales_transactions"),
            F.sum("units_sold").alias("total_units_sold"),
            rounded_ratio(F.sum("units_sold"), F.sum("sales_with_quantity")).alias(
                "avg_units_per_transaction"
            ),
        )
        .orderBy("lifecycle_stage")
        .withColumn("lifecycle_stage", band_label("lifecycle_stage", AGE_LABELS))
    )

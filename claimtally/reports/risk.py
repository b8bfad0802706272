"""Claim frequency by segment compared with the portfolio baseline, rounded for management reporting.

Frequency is claims per 100 sales, counting every claim on a sale. The portfolio includes all sales and their
claims, regardless of store or product. Rounding is applied last, using HALF_UP (ties away from zero).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, lag

from claimtally.defaults import MIN_EXPOSURE
from claimtally.functions.bands import (
    AGE_LABELS,
    PRICE_LABELS,
    band_label,
    catalog_price_band,
)
from claimtally.functions.ratios import percent, rounded_growth_percent, rounded_percent
from claimtally.operators.portfolio import Portfolio, Source
from claimtally.operators.totals import compare_to_portfolio_rounded, totals

_DIFFERENCE_COLUMN = "difference_from_portfolio_pct_points"
_TOTAL_RENAMES = {"units_sold": "total_units_sold", "claims": "total_claims"}
_WARRANTY_RENAMES = {"sales_exposure": "total_sales", "claims": "warranty_claims"}


def _compare_to_portfolio(segments: DataFrame) -> DataFrame:
    return compare_to_portfolio_rounded(segments).withColumnsRenamed(_TOTAL_RENAMES)


def portfolio_baseline(spark: SparkSession, source: Source) -> DataFrame:
    """Return total sales, total claims and the overall claim rate rounded to two and four decimal places."""
    portfolio_totals = Portfolio.of(spark, source).grand_total()
    return portfolio_totals.withColumns(
        {
            "overall_claim_rate_pct": rounded_percent("total_claims", "total_sales"),
            "overall_claim_rate_decimals": rounded_percent(
                "total_claims", "total_sales", places=4
            ),
        }
    )


def category_experience(spark: SparkSession, source: Source) -> DataFrame:
    """Compare claim frequency per category name with the portfolio baseline."""
    portfolio = Portfolio.of(spark, source)
    products = portfolio.with_catalog(
        totals(portfolio.experience("product_id"), "product_id")
    )
    return (
        _compare_to_portfolio(totals(products, "known_category", "category_name"))
        .filter("known_category")
        .select(
            "category_name",
            "sales_exposure",
            "total_claims",
            "claim_rate_pct",
            _DIFFERENCE_COLUMN,
        )
        .orderBy(desc("claim_rate_pct"), asc_nulls_last("category_name"))
    )


def category_claim_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales, claims and claim rate per category name, without the portfolio comparison."""
    return category_experience(spark, source).select(
        "category_name",
        col("sales_exposure").alias("total_sales"),
        col("total_claims").alias("warranty_claims"),
        col("claim_rate_pct").alias("warranty_claim_rate"),
    )


def country_experience(spark: SparkSession, source: Source) -> DataFrame:
    """Return units sold and claim frequency per country, compared with the portfolio baseline."""
    portfolio = Portfolio.of(spark, source)
    country_totals = totals(
        portfolio.with_store(portfolio.experience("store_id")), "known_store", "country"
    )
    return (
        _compare_to_portfolio(country_totals)
        .filter("known_store")
        .select(
            "country",
            "sales_exposure",
            "total_units_sold",
            "total_claims",
            "claim_rate_pct",
            _DIFFERENCE_COLUMN,
        )
        .orderBy(desc("claim_rate_pct"), asc_nulls_last("country"))
    )


def price_band_experience(spark: SparkSession, source: Source) -> DataFrame:
    """Return exposure, units sold and claim frequency of catalog products by price band."""
    portfolio = Portfolio.of(spark, source)
    sales = portfolio.experience("product_id").join(portfolio.products, "product_id")
    return (
        totals(sales, catalog_price_band().alias("band"))
        .orderBy("band")
        .select(
            band_label("band", PRICE_LABELS).alias("price_segment"),
            col("sales_exposure").alias("total_sales"),
            col("units_sold").alias("total_units_sold"),
            col("claims").alias("total_claims"),
            rounded_percent("claims", "sales_exposure").alias("claim_rate_pct"),
        )
    )


def product_risk_screen(
    spark: SparkSession,
    source: Source,
    *,
    min_exposure: int = MIN_EXPOSURE,
    top: int = 10,
) -> DataFrame:
    """Return the categorised products with the highest claim frequency, breaking ties by descending exposure."""
    portfolio = Portfolio.of(spark, source)
    return (
        _compare_to_portfolio(portfolio.product_experience())
        .filter(col("sales_exposure") >= min_exposure)
        .join(portfolio.categories, "category_id")
        .select(
            "product_id",
            "product_name",
            "category_name",
            "sales_exposure",
            "total_units_sold",
            "total_claims",
            "claim_rate_pct",
            _DIFFERENCE_COLUMN,
        )
        .orderBy(desc("claim_rate_pct"), desc("sales_exposure"), "product_id")
        .limit(top)
    )


def top_claim_rate_products(
    spark: SparkSession,
    source: Source,
    *,
    min_exposure: int = MIN_EXPOSURE,
    top: int = 10,
) -> DataFrame:
    """Return the products with the highest claim rate, including uncategorised products."""
    portfolio = Portfolio.of(spark, source)
    return (
        totals(portfolio.experience("product_id"), "product_id")
        .filter(col("sales_exposure") >= min_exposure)
        .join(portfolio.products, "product_id")
        .select("product_id", "product_name", "sales_exposure", "claims")
        .withColumn("warranty_claim_rate", rounded_percent("claims", "sales_exposure"))
        .withColumnsRenamed(_WARRANTY_RENAMES)
        .orderBy(desc("warranty_claim_rate"), "product_id")
        .limit(top)
    )


def composite_risk_score(
    spark: SparkSession,
    source: Source,
    *,
    min_exposure: int = MIN_EXPOSURE,
    top: int = 10,
) -> DataFrame:
    """Rank products for investigation by excess claim rate weighted by the square root of exposure."""
    return (
        _compare_to_portfolio(Portfolio.of(spark, source).product_experience())
        .filter(col("known_product") & (col("sales_exposure") >= min_exposure))
        .select(
            "product_id",
            "product_name",
            "sales_exposure",
            "total_claims",
            "claim_rate_pct",
            _DIFFERENCE_COLUMN,
            col("relative_risk_index").alias("composite_risk_score"),
        )
        .orderBy(desc("composite_risk_score"), "product_id")
        .limit(top)
    )


def store_risk_screen(
    spark: SparkSession,
    source: Source,
    *,
    min_exposure: int = MIN_EXPOSURE,
    top: int = 10,
) -> DataFrame:
    """Return the stores with the highest claim frequency. Stores with the same name are reported separately."""
    return (
        _compare_to_portfolio(Portfolio.of(spark, source).store_experience())
        .filter(col("known_store") & (col("sales_exposure") >= min_exposure))
        .select(
            "store_id",
            "store_name",
            "country",
            "sales_exposure",
            "total_claims",
            "claim_rate_pct",
            _DIFFERENCE_COLUMN,
        )
        .orderBy(desc("claim_rate_pct"), "store_id")
        .limit(top)
    )


def stores_above_company_claim_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return stores whose claim rate, rounded to two decimal places, exceeds the unrounded company rate."""
    return (
        compare_to_portfolio_rounded(Portfolio.of(spark, source).store_experience())
        .filter("known_store")
        .filter(col("claim_rate_pct") > percent("portfolio_claims", "portfolio_sales"))
        .withColumnsRenamed(_WARRANTY_RENAMES)
        .select(
            "store_id",
            "store_name",
            "country",
            "total_sales",
            "warranty_claims",
            col("claim_rate_pct").alias("store_claim_rate"),
            rounded_percent("portfolio_claims", "portfolio_sales").alias(
                "company_claim_rate"
            ),
        )
        .orderBy(desc("store_claim_rate"), "store_id")
    )


def _lifecycle_stages(portfolio: Portfolio) -> DataFrame:
    stage_totals = (
        totals(portfolio.experience("age_band"), "age_band")
        .dropna(subset="age_band")
        .orderBy("age_band")
    )
    return stage_totals.withColumn(
        "lifecycle_stage", band_label("age_band", AGE_LABELS)
    )


def lifecycle_claim_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Return claims per 100 sales by product age at the sale date."""
    return _lifecycle_stages(Portfolio.of(spark, source)).select(
        "lifecycle_stage",
        "sales_exposure",
        col("claims").alias("total_claims"),
        rounded_percent("claims", "sales_exposure").alias("claim_rate_pct"),
    )


def lifecycle_claim_incidence(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of sales with at least one claim, by product age at the sale date."""
    return _lifecycle_stages(Portfolio.of(spark, source)).select(
        "lifecycle_stage",
        col("sales_exposure").alias("total_sales"),
        col("sales_with_claim").alias("sales_with_warranty_claims"),
        rounded_percent("sales_with_claim", "sales_exposure").alias(
            "warranty_claim_rate"
        ),
    )


def monthly_claim_rate_change(spark: SparkSession, source: Source) -> DataFrame:
    """Return the claim rate per sale month and its month-over-month percentage change.

    The change is computed from the rounded rates so that readers can reproduce it from the report.
    """
    sales = Portfolio.of(spark, source).experience("sale_month")
    month_order = asc_nulls_last("month_start")
    prev_rate = lag("claim_rate_pct").over(Window.orderBy(month_order))
    return (
        totals(sales, col("sale_month").alias("month_start"))
        .select("month_start", "sales_exposure", col("claims").alias("total_claims"))
        .withColumn("claim_rate_pct", rounded_percent("total_claims", "sales_exposure"))
        .withColumn(
            "mom_change_pct", rounded_growth_percent("claim_rate_pct", prev_rate)
        )
        .orderBy(month_order)
    )

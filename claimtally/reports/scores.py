"""Unrounded risk scores for analysts, and the underlying master table.

Unlike the management reports, these group by name and keep every sale: sales with an unknown store or
product are grouped under null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    datediff,
    desc,
    lag,
    lit,
    when,
    year,
    zeroifnull,
)

from claimtally.defaults import MIN_EXPOSURE
from claimtally.functions.bands import (
    AGE_LABELS,
    PRICE_LABELS,
    band_label,
    calendar_age_band,
    strict_price_band,
)
from claimtally.functions.dates import calendar_months_between, month_label
from claimtally.functions.ratios import growth_percent, percent
from claimtally.operators.portfolio import Portfolio, Source
from claimtally.operators.totals import compare_to_portfolio, totals
from claimtally.schema import PRODUCTS, SALES, STORES, WARRANTY

_SEGMENT_TYPES = (
    "category_name",
    "product_name",
    "store_name",
    "country",
    "price_segment",
)
_SCORE_COLUMNS = (
    "claim_rate_pct",
    "difference_from_portfolio_pct_points",
    "relative_risk_index",
)


def _with_price_segment(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "price_segment", band_label(strict_price_band(), PRICE_LABELS)
    )


def sale_claim_master(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per sale-claim pair, with store, product, category and derived risk features.

    A sale without claims has one row. A sale with multiple claims is repeated, so summing quantity overcounts.
    """
    portfolio = Portfolio.of(spark, source)
    sale_claims = portfolio.join_claims(
        portfolio.distinct(WARRANTY), portfolio.sales, "right"
    )
    return _with_price_segment(
        portfolio.with_catalog(portfolio.with_store(sale_claims))
    ).select(
        *SALES.columns,
        *STORES.value_columns,
        *PRODUCTS.value_columns,
        "category_name",
        "claim_id",
        "claim_date",
        "repair_status",
        col("claim_id").isNotNull().cast("int").alias("has_claim"),
        datediff("claim_date", "sale_date").alias("days_to_claim"),
        year("sale_date").alias("sale_year"),
        month_label("sale_date").alias("sale_month"),
        calendar_months_between("sale_date", "launch_date").alias("launch_months_ago"),
        "price_segment",
        band_label(calendar_age_band(), AGE_LABELS).alias("lifecycle_stage"),
    )


def portfolio_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return total sales, their claim count, and the unrounded claim rate used as the baseline for all scores."""
    counts = Portfolio.of(spark, source).grand_total()
    return counts.withColumn(
        "overall_claim_rate_pct", percent("total_claims", "total_sales")
    )


def segment_risk_scores(
    spark: SparkSession, source: Source, *, min_exposure: int = MIN_EXPOSURE
) -> DataFrame:
    """Compute risk scores by category, product name, store name, country and price segment in one pass.

    The four price segments are exempt from ``min_exposure`` and have null ``units_sold``.
    """
    portfolio = Portfolio.of(spark, source)
    base_totals = totals(
        portfolio.experience("store_id", "product_id"), "store_id", "product_id"
    )
    base_totals = _with_price_segment(
        portfolio.with_catalog(portfolio.with_store(base_totals))
    )
    unpivoted = base_totals.unpivot(
        ["sales_exposure", "claims", "units_sold"],
        list(_SEGMENT_TYPES),
        "group_type",
        "group_value",
    )
    is_price_segment = col("group_type") == "price_segment"
    return (
        compare_to_portfolio(
            totals(unpivoted, "group_type", "group_value"), "group_type"
        )
        .filter(is_price_segment | (col("sales_exposure") >= min_exposure))
        .withColumn("units_sold", when(~is_price_segment, zeroifnull("units_sold")))
        .select(
            "group_type",
            "group_value",
            "sales_exposure",
            "claims",
            "units_sold",
            *_SCORE_COLUMNS,
        )
    )


def risk_by(
    spark: SparkSession,
    source: Source,
    group_col: str,
    *,
    min_exposure: int = MIN_EXPOSURE,
) -> DataFrame:
    """Compute risk scores grouped by a store, product or category column, or by ``price_segment``.

    Results are sorted by relative risk index, then exposure, both descending.
    """
    portfolio = Portfolio.of(spark, source)
    if group_col in STORES.columns:
        base_totals = portfolio.with_store(
            totals(portfolio.experience("store_id"), "store_id")
        )
    else:
        base_totals = portfolio.with_catalog(
            totals(portfolio.experience("product_id"), "product_id")
        )
        base_totals = _with_price_segment(base_totals)
    return (
        compare_to_portfolio(totals(base_totals, group_col))
        .filter(col("sales_exposure") >= min_exposure)
        .select(
            group_col,
            "sales_exposure",
            "claims",
            zeroifnull("units_sold").alias("units_sold"),
            *_SCORE_COLUMNS,
            lit(group_col).alias("group_type"),
        )
        .orderBy(
            desc("relative_risk_index"),
            desc("sales_exposure"),
            asc_nulls_last(group_col),
        )
    )


def risk_by_category(
    spark: SparkSession, source: Source, *, min_exposure: int = MIN_EXPOSURE
) -> DataFrame:
    """Compute risk scores by category name."""
    return risk_by(spark, source, "category_name", min_exposure=min_exposure)


def risk_by_product(
    spark: SparkSession, source: Source, *, min_exposure: int = MIN_EXPOSURE
) -> DataFrame:
    """Compute risk scores by product name; products with the same name are grouped together."""
    return risk_by(spark, source, "product_name", min_exposure=min_exposure)


def risk_by_store(
    spark: SparkSession, source: Source, *, min_exposure: int = MIN_EXPOSURE
) -> DataFrame:
    """Compute risk scores by store name; stores with the same name are grouped together."""
    return risk_by(spark, source, "store_name", min_exposure=min_exposure)


def risk_by_country(
    spark: SparkSession, source: Source, *, min_exposure: int = MIN_EXPOSURE
) -> DataFrame:
    """Compute risk scores by country."""
    return risk_by(spark, source, "country", min_exposure=min_exposure)


def risk_by_price_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Compute risk scores by price segment, with no minimum exposure."""
    return risk_by(spark, source, "price_segment", min_exposure=1).drop("units_sold")


def risk_score_summary(
    spark: SparkSession,
    source: Source,
    *,
    min_exposure: int = MIN_EXPOSURE,
    top: int = 10,
) -> DataFrame:
    """Return the product names with the highest relative risk."""
    return (
        risk_by_product(spark, source, min_exposure=min_exposure)
        .limit(top)
        .drop("units_sold", "group_type")
    )


def risk_by_lifecycle_stage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute claim frequency by product age in calendar months, including the month before launch."""
    portfolio = Portfolio.of(spark, source)
    sales = portfolio.experience("product_id", "sale_month").join(
        portfolio.products, "product_id"
    )
    return (
        totals(sales, calendar_age_band("sale_month").alias("band"))
        .dropna(subset="band")
        .orderBy("band")
        .select(
            band_label("band", AGE_LABELS).alias("lifecycle_stage"),
            "sales_exposure",
            "claims",
        )
        .withColumn("claim_rate_pct", percent("claims", "sales_exposure"))
    )


def monthly_claim_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each sale month's claim rate to the previous month with sales. Undated sales sort last."""
    sales = Portfolio.of(spark, source).experience("sale_month")
    month_order = asc_nulls_last("sale_month")
    return (
        totals(sales, "sale_month")
        .withColumn("claim_rate_pct", percent("claims", "sales_exposure"))
        .withColumn(
            "prev_claim_rate_pct",
            lag("claim_rate_pct").over(Window.orderBy(month_order)),
        )
        .orderBy(month_order)
        .select(
            month_label("sale_month").alias("sale_month"),
            "sales_exposure",
            "claims",
            "claim_rate_pct",
            "prev_claim_rate_pct",
            growth_percent("claim_rate_pct", "prev_claim_rate_pct").alias(
                "month_over_month_change_pct"
            ),
        )
    )

"""Segment reports: multi-measure summaries, seasonality, mix-adjusted risk and confidence intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    grouping_id,
    min_by,
    month,
    rank,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from claimtally.defaults import MIN_EXPOSURE
from claimtally.functions.ratios import percent
from claimtally.functions.statistics import wilson_limits
from claimtally.operators.portfolio import Portfolio, Source
from claimtally.operators.totals import (
    compare_to_portfolio,
    measure_sums,
    totals,
    with_revenue,
)
from claimtally.reports.timing import delay_quantile


def experience_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate exposure, revenue and claim frequency by country, category and year, with all subtotals.

    ``total_level`` is the grouping ID, which distinguishes subtotals from null values: it adds 4, 2 and 1 when
    country, category and year are rolled up. Sales are pre-aggregated so the cube does not expand each sale.
    """
    portfolio = Portfolio.of(spark, source)
    sales = portfolio.with_store(
        portfolio.experience("store_id", "product_id", "sale_year")
    )
    base_totals = totals(sales, "country", "product_id", "sale_year")
    base_totals = with_revenue(portfolio.with_catalog(base_totals))
    group_cols = ["country", "category_name", "sale_year"]
    return (
        base_totals.cube(*group_cols)
        .agg(grouping_id().cast("int").alias("total_level"), *measure_sums(base_totals))
        .select(
            "total_level",
            *group_cols,
            "sales_exposure",
            "units_sold",
            "revenue",
            "claims",
            "sales_with_claim",
        )
        .withColumn("claim_rate_pct", percent("claims", "sales_exposure"))
    )


def store_scorecard(
    spark: SparkSession, source: Source, *, min_exposure: int = MIN_EXPOSURE
) -> DataFrame:
    """Return volume, revenue, revenue rank, top product, claim risk and median claim delay for each store.

    Includes stores without sales. All metrics derive from one aggregation by store, product and claim delay.
    """
    portfolio = Portfolio.of(spark, source)
    group_cols = ["store_id", "product_id", "days_to_claim"]
    base_totals = totals(
        portfolio.fold_unknown_stores(portfolio.experience(*group_cols)), *group_cols
    )
    product_sales = F.sum("sales_exposure").over(
        Window.partitionBy("store_id", "product_id")
    )
    base_totals = with_revenue(
        portfolio.with_product(base_totals.withColumn("product_sales", product_sales))
    )
    product_sort_key = when(
        col("known_product"), struct(-col("product_sales"), "product_id")
    )
    valid_delay = when(col("days_to_claim") >= 0, col("days_to_claim"))
    store_totals = base_totals.groupBy("store_id").agg(
        *measure_sums(base_totals),
        min_by("product_id", product_sort_key).alias("top_product_id"),
        delay_quantile(0.5, valid_delay).alias("median_days_to_claim"),
    )
    revenue_window = Window.partitionBy("country").orderBy(desc("revenue"))
    risk_index = when(col("sales_exposure") >= min_exposure, col("relative_risk_index"))
    return (
        portfolio.stores.join(compare_to_portfolio(store_totals), "store_id", "left")
        .withColumns(
            {name: zeroifnull(name) for name in ("sales_exposure", "claims", "revenue")}
        )
        .select(
            "store_id",
            "country",
            "sales_exposure",
            "claims",
            "revenue",
            rank().over(revenue_window).alias("revenue_rank"),
            "top_product_id",
            risk_index.alias("relative_risk_index"),
            "median_days_to_claim",
        )
    )


def claim_seasonality(
    spark: SparkSession, source: Source, *, min_exposure: int = MIN_EXPOSURE
) -> DataFrame:
    """Compute claim frequency by country and sale month (1-12), and its ratio to the country's overall rate."""
    portfolio = Portfolio.of(spark, source)
    sales = portfolio.experience("store_id", "sale_date").filter(
        col("sale_date").isNotNull()
    )
    monthly = totals(
        sales.join(portfolio.stores, "store_id"),
        "country",
        month("sale_date").alias("month_number"),
    )
    seasonal_index = try_divide(
        "claim_rate_pct", percent("portfolio_claims", "portfolio_sales")
    )
    return compare_to_portfolio(monthly, "country").select(
        "country",
        "month_number",
        "sales_exposure",
        "claims",
        "claim_rate_pct",
        when(col("sales_exposure") >= min_exposure, seasonal_index).alias(
            "seasonal_index"
        ),
    )


def mix_adjusted_store_risk(
    spark: SparkSession, source: Source, *, min_exposure: int = MIN_EXPOSURE
) -> DataFrame:
    """Compare each store's actual claims to those expected from its mix of products and sale years.

    A ratio near 1 means that the store's claim rate is explained by its mix.
    """
    portfolio = Portfolio.of(spark, source)
    sales = portfolio.fold_unknown_stores(
        portfolio.experience("store_id", "product_id", "sale_year")
    )
    product_year_window = Window.partitionBy("product_id", "sale_year")
    expected_rate = F.sum("claims").over(product_year_window) / F.sum(
        "sales_exposure"
    ).over(product_year_window)
    return (
        totals(sales, "store_id", "product_id", "sale_year")
        .withColumn("expected_claims", col("sales_exposure") * expected_rate)
        .filter(col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("sales_exposure", "claims", "expected_claims")
            ]
        )
        .filter(col("sales_exposure") >= min_exposure)
        .withColumn("actual_to_expected", try_divide("claims", "expected_claims"))
    )


def claim_rate_confidence(
    spark: SparkSession, source: Source, *, z: float = 1.96
) -> DataFrame:
    """Compute the Wilson confidence interval for the share of sales with a claim, per product and per store.

    The ``verdict`` is ``above`` or ``below`` only if the portfolio's share lies outside the interval.
    """
    portfolio = Portfolio.of(spark, source)
    sales = portfolio.experience("store_id", "product_id")
    unpivoted = (
        portfolio.fold_unknown_products(portfolio.fold_unknown_stores(sales))
        .withColumnsRenamed({"product_id": "product", "store_id": "store"})
        .unpivot(
            ["sales_exposure", "sales_with_claim"],
            ["product", "store"],
            "group_type",
            "group_id",
        )
    )
    type_window = Window.partitionBy("group_type")
    overall_pct = percent(
        F.sum("sales_with_claim").over(type_window),
        F.sum("sales_exposure").over(type_window),
    )
    lower, upper = wilson_limits(col("sales_with_claim"), col("sales_exposure"), z)
    verdict = when(col("lower_pct") > overall_pct, "above").when(
        col("upper_pct") < overall_pct, "below"
    )
    return (
        totals(unpivoted, "group_type", "group_id")
        .withColumns({"lower_pct": 100 * lower, "upper_pct": 100 * upper})
        .withColumn("verdict", verdict.otherwise("unclear"))
        .filter(col("group_id").isNotNull())
    )

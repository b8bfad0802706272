"""Retrospective claim rate analysis: rate change decomposition and risk score backtesting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lead,
    lit,
    row_number,
    sequence,
    stack,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from claimtally.defaults import AS_OF, MIN_EXPOSURE
from claimtally.functions.ratios import percent
from claimtally.operators.portfolio import Portfolio, Source
from claimtally.operators.totals import compare_to_portfolio, totals


def _aggregate_by_product_year(portfolio: Portfolio, as_of: date) -> DataFrame:
    """Aggregate by product and year up to ``as_of``, filling missing years with zeros.

    ``sales`` and ``claims`` are counted by sale year; ``learnt`` counts claims by the year they became known.
    """
    is_filed = col("claim_date") <= as_of
    sale_year = year("sale_date")
    claim_year = when(is_filed, year("claim_date"))
    claims = when(is_filed, col("claims"))
    zero = lit(0).cast("long")
    sale_year_row = sale_year, col("sales_exposure"), claims, zero
    report_year_row = greatest(sale_year, claim_year), zero, zero, claims
    measures = ("sales", "claims", "learnt")
    sales = portfolio.where_sales(col("sale_date") <= as_of).experience(
        "product_id", "sale_date", "claim_date"
    )
    next_year = lead("year", default=as_of.year + 1).over(
        Window.partitionBy("product_id").orderBy("year")
    )
    is_observed_year = col("screen_year") == col("year")
    return (
        portfolio.fold_unknown_products(sales)
        .select(
            "product_id",
            stack(lit(2), *sale_year_row, *report_year_row).alias("year", *measures),
        )
        .groupBy("product_id", "year")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumn("until", next_year - 1)
        .withColumn("screen_year", explode(sequence("year", "until")))
        .withColumns(
            {name: zeroifnull(when(is_observed_year, col(name))) for name in measures}
        )
    )


def risk_screen_backtest(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    min_exposure: int = MIN_EXPOSURE,
) -> DataFrame:
    """Rank products by point-in-time risk score at each year end, alongside the outcome of the next year's sales.

    A claim is known from the later of its claim date and sale date. A year is screened only if both it and
    the next year have sales.
    """
    year_window = Window.partitionBy("screen_year")
    product_window = Window.partitionBy("product_id").orderBy("screen_year")
    portfolio_sales = F.sum("sales").over(year_window)
    excess_rate = percent("claims", "sales") - percent(
        F.sum("claims").over(year_window), portfolio_sales
    )
    product_years = _aggregate_by_product_year(
        Portfolio.of(spark, source), as_of
    ).withColumns({"traded": portfolio_sales > 0, "excess": excess_rate})
    cumulative_totals = product_years.select(
        "screen_year",
        "product_id",
        F.sum("sales").over(product_window).alias("sales_exposure"),
        F.sum("learnt").over(product_window).alias("claims"),
        (col("traded") & lead("traded").over(product_window)).alias("screened"),
        lead(struct("sales", "claims", "excess")).over(product_window).alias("next"),
    )
    return (
        compare_to_portfolio(cumulative_totals, "screen_year")
        .filter(
            col("screened")
            & col("product_id").isNotNull()
            & (col("sales_exposure") >= min_exposure)
        )
        .select(
            "screen_year",
            "product_id",
            "sales_exposure",
            "claims",
            col("relative_risk_index").alias("risk_score"),
            row_number()
            .over(year_window.orderBy(desc("relative_risk_index"), "product_id"))
            .alias("screen_rank"),
            col("next.sales").alias("next_sales"),
            col("next.claims").alias("next_claims"),
            col("next.excess").alias("next_excess_pct_points"),
        )
    )


def claim_rate_change_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose the month-over-month claim rate change into mix and rate effects by category.

    Each effect is the change in one factor times the mean of the other, so the effects sum exactly to the
    monthly change. A category missing from one of the two months is assumed to have the same rate in both.
    """
    portfolio = Portfolio.of(spark, source)
    sales = portfolio.with_product(
        portfolio.experience("product_id", "sale_month")
    ).dropna(subset="sale_month")

    def sum_at_lag(lag_months: int, measure: str) -> Column:
        return F.sum(when(col("back") == lag_months, col(measure)).otherwise(0))

    def monthly_share(measure: str) -> Column:
        return try_divide(
            col(measure), F.sum(measure).over(Window.partitionBy("sale_month"))
        )

    rates = percent("claims", "sales_exposure"), percent(
        "previous_claims", "previous_sales"
    )
    rate = coalesce(*rates)
    prev_rate = coalesce(*reversed(rates))
    effects = {
        "mix_effect_pct_points": (
            monthly_share("sales_exposure") - monthly_share("previous_sales")
        )
        * (rate + prev_rate)
        / 2,
        "rate_effect_pct_points": (rate - prev_rate)
        * (monthly_share("sales_exposure") + monthly_share("previous_sales"))
        / 2,
    }
    return (
        totals(sales, "sale_month", "category_id")
        .withColumn("back", explode(lit([0, 1])))
        .groupBy(add_months("sale_month", "back").alias("sale_month"), "category_id")
        .agg(
            sum_at_lag(0, "sales_exposure").alias("sales_exposure"),
            sum_at_lag(0, "claims").alias("claims"),
            sum_at_lag(1, "sales_exposure").alias("previous_sales"),
            sum_at_lag(1, "claims").alias("previous_claims"),
        )
        .withColumns(effects)
        .dropna(subset=list(effects))
    )

"""Claim development and cohort reports that account for the limited claim history of recent sales.

Sales are aggregated by day or month before being expanded across calendar periods, so the exploded rows
and windows scale with the number of periods rather than the number of sales.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    last_day,
    least,
    lit,
    map_from_entries,
    product,
    sequence,
    sqrt,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from claimtally.defaults import AS_OF, FIRST_YEAR_DAYS, MIN_EXPOSURE
from claimtally.functions.dates import (
    calendar_months_between,
    month_ordinal,
    month_start,
    months_spanning,
)
from claimtally.functions.ratios import percent
from claimtally.functions.rules import has_valid_date
from claimtally.operators.portfolio import Portfolio, Source
from claimtally.operators.skew import with_row_number_and_lag
from claimtally.operators.totals import totals
from claimtally.schema import WARRANTY


def _is_filed_by(cutoff_date: Column | date) -> Column:
    return col("claim_date").between(col("sale_date"), cutoff_date)


def claim_development_triangle(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Return claims by sale month and development month up to ``as_of``, to compare cohorts at the same age."""
    sales = (
        Portfolio.of(spark, source)
        .experience("sale_date", "claim_date")
        .filter(col("sale_date") <= as_of)
    )
    development_month = when(
        _is_filed_by(as_of), calendar_months_between("claim_date", "sale_date")
    )
    triangle_cells = totals(
        sales,
        month_start("sale_date").alias("sale_month"),
        development_month.alias("development"),
    )
    # One map entry per development month.
    entries = collect_list(
        when(col("development").isNotNull(), struct("development", "claims"))
    )
    cohorts = triangle_cells.groupBy("sale_month").agg(
        F.sum("sales_exposure").alias("sales_exposure"),
        map_from_entries(entries).alias("claims_at"),
    )
    development_range = sequence(
        lit(0), calendar_months_between(lit(as_of), "sale_month")
    )
    cumulative_window = Window.partitionBy("sale_month").orderBy("development_month")
    return (
        cohorts.withColumn("development_month", explode(development_range))
        .select(
            "sale_month",
            "development_month",
            "sales_exposure",
            zeroifnull(try_element_at("claims_at", "development_month")).alias(
                "new_claims"
            ),
        )
        .withColumn("cumulative_claims", F.sum("new_claims").over(cumulative_window))
        .withColumn(
            "cumulative_rate_pct", percent("cumulative_claims", "sales_exposure")
        )
    )


def ultimate_claim_projection(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Project future claims and the ultimate claim rate for each sale month.

    The raw monthly rate understates recent cohorts, which have had less time to develop. Each cohort is
    projected using the claims per sale of older cohorts at the development months it has not yet reached
    (the additive method). Only complete months count, and nothing is projected beyond the oldest observed age.
    All sales with a valid date are included, unless restricted by ``start``.
    """
    last_month_end = (as_of + timedelta(1)).replace(day=1) - timedelta(1)
    portfolio = Portfolio.of(spark, source).where_sales(
        has_valid_date("sale_date", start)
    )
    is_latest = col("development_month") == calendar_months_between(
        lit(last_month_end), "sale_month"
    )
    cohort = struct(
        "sale_month",
        "sales_exposure",
        col("cumulative_claims").alias("reported_claims"),
    )
    development_rates = (
        claim_development_triangle(spark, portfolio, as_of=last_month_end)
        .groupBy("development_month")
        .agg(
            (F.sum("new_claims") / F.sum("sales_exposure")).alias("claims_per_sale"),
            F.max(when(is_latest, cohort)).alias("cohort"),
        )
    )
    future_window = Window.orderBy(desc("development_month")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        development_rates.withColumn(
            "still_to_come", zeroifnull(F.sum("claims_per_sale").over(future_window))
        )
        .dropna(subset="cohort")
        .select(
            "cohort.*",
            (col("cohort.sales_exposure") * col("still_to_come")).alias(
                "further_claims"
            ),
        )
        .withColumn(
            "ultimate_rate_pct",
            percent(col("reported_claims") + col("further_claims"), "sales_exposure"),
        )
        .orderBy("sale_month")
    )


def time_to_first_claim(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the Kaplan-Meier estimate of the claim-free share of sales, by category and age in days.

    Sales without a claim are right-censored at ``as_of``.
    """
    portfolio = Portfolio.of(spark, source)
    sales = portfolio.sales_with_first_claim.filter(col("sale_date") <= as_of)
    duration = datediff(least("first_claim_date", lit(as_of)), "sale_date")
    category_window = Window.partitionBy("category_id")
    survival = product(1 - col("first_claims") / col("at_risk")).over(
        category_window.orderBy("age_days")
    )
    return (
        portfolio.with_catalog(sales)
        .filter("known_category")
        .groupBy("category_id", duration.alias("age_days"))
        .agg(
            count("*").alias("leaving"),
            count_if(col("first_claim_date") <= as_of).alias("first_claims"),
        )
        .withColumn(
            "at_risk", F.sum("leaving").over(category_window.orderBy(desc("age_days")))
        )
        .filter(col("first_claims") > 0)
        .select(
            "category_id",
            "age_days",
            "at_risk",
            "first_claims",
            survival.alias("claim_free_share"),
        )
    )


def in_force_claim_frequency(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    cover_days: int = FIRST_YEAR_DAYS,
) -> DataFrame:
    """Return claims per 100 exposure years by calendar month and category.

    Coverage runs from the sale date to ``cover_days`` days later. Claims count in the month they were filed.
    """
    portfolio = Portfolio.of(spark, source)
    sales = portfolio.experience("product_id", "sale_date", "claim_date").filter(
        col("sale_date") <= as_of
    )
    cover_end = least(date_add("sale_date", cover_days), lit(as_of))
    claim_month = when(_is_filed_by(cover_end), month_start("claim_date")).alias(
        "claim_month"
    )
    daily_totals = totals(
        portfolio.with_catalog(sales).filter("known_category"),
        "category_id",
        "sale_date",
        claim_month,
    )
    month = col("calendar_month")
    covered_days = (
        datediff(least(cover_end, last_day(month)), greatest("sale_date", month)) + 1
    )
    return (
        daily_totals.withColumn(
            "calendar_month", explode(months_spanning("sale_date", cover_end))
        )
        .groupBy("category_id", "calendar_month")
        .agg(
            F.sum("sales_exposure").alias("sales_in_force"),
            F.sum(col("sales_exposure") * covered_days).alias("exposure_days"),
            F.sum(when(col("claim_month") == month, col("claims")).otherwise(0)).alias(
                "claims"
            ),
        )
        .withColumn(
            "annual_claim_rate_pct", percent(col("claims") * 365, "exposure_days")
        )
    )


def product_claim_spikes(
    spark: SparkSession,
    source: Source,
    *,
    baseline_months: int = 24,
    min_exposure: int = MIN_EXPOSURE,
    min_claims: int = 3,
    sigmas: float = 3.0,
) -> DataFrame:
    """Compare each product's claims per sale month with its rolling baseline to flag suspected defective batches.

    A spike has at least ``min_claims`` claims and exceeds the expected count by more than ``sigmas``
    Poisson standard deviations.
    """
    portfolio = Portfolio.of(spark, source)
    sales = portfolio.experience("product_id", "sale_date").filter(
        col("sale_date").isNotNull()
    )
    baseline_window = (
        Window.partitionBy("product_id")
        .orderBy(month_ordinal("sale_month"))
        .rangeBetween(-baseline_months, -1)
    )
    expected_claims = (
        col("sales_exposure").cast("double")
        * col("baseline_claims")
        / col("baseline_sales")
    )
    exceeds_threshold = col("claims") - col("expected_claims") > sigmas * sqrt(
        "expected_claims"
    )
    return (
        totals(sales, "product_id", month_start("sale_date").alias("sale_month"))
        .join(portfolio.products.select("product_id"), "product_id")
        .select(
            "product_id",
            "sale_month",
            "sales_exposure",
            "claims",
            F.sum("sales_exposure").over(baseline_window).alias("baseline_sales"),
            F.sum("claims").over(baseline_window).alias("baseline_claims"),
        )
        .filter(col("baseline_sales") >= min_exposure)
        .withColumn("expected_claims", expected_claims)
        .withColumn("is_spike", (col("claims") >= min_claims) & exceeds_threshold)
    )


def repeat_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Return repeat claims on the same sale, with the days since the previous claim and its repair status.

    Repeat claims indicate failed repairs. Claims with a null date or dated before the sale are excluded.
    """
    portfolio = Portfolio.of(spark, source)
    claims = portfolio.join_claims(
        portfolio.distinct(WARRANTY), portfolio.claimed_sales
    )
    numbered_claims = with_row_number_and_lag(
        claims.filter(col("claim_date") >= col("sale_date")).select(
            *WARRANTY.columns, "product_id"
        ),
        key="sale_id",
        order=["claim_date", "claim_id"],
        carry=["claim_id", "claim_date", "repair_status"],
        hot_keys=portfolio.hot_sale_ids,
    )
    return numbered_claims.filter(col("number") > 1).select(
        "claim_id",
        "sale_id",
        "product_id",
        col("number").alias("claim_number"),
        col("previous.claim_id").alias("previous_claim_id"),
        col("previous.repair_status").alias("previous_repair_status"),
        datediff("claim_date", "previous.claim_date").alias("days_since_previous"),
    )

"""Reports on the delay from sale to claim and the age of open claims.

Delay reports exclude claims with no matching sale or with a null or negative delay. Exact quantiles are
cheap here: Spark keeps one counter per distinct value, and delays in whole days have low cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    median,
    percentile,
    try_divide,
    when,
    zeroifnull,
)

from claimtally.defaults import AS_OF
from claimtally.functions.ratios import percent, rounded_percent, rounded_ratio
from claimtally.functions.text import OPEN_STATES, UNKNOWN_STATE, repair_state
from claimtally.operators.portfolio import Portfolio, Source
from claimtally.schema import WARRANTY

# Days after the sale at which the cumulative share of filed claims is reported.
FILING_DEADLINES = (30, 90, 180, 365)


def delay_quantile(
    quantile: float | list[float], delay: Column | str = "days_to_claim"
) -> Column:
    """Return the exact, interpolated quantile of the delays, weighted by the ``claims`` column."""
    return percentile(delay, quantile, col("claims"))


def _claim_count() -> Column:
    return zeroifnull(F.sum("claims"))


def _claims_filed_within(days: int) -> Column:
    return F.sum(when(col("days_to_claim") <= days, col("claims")).otherwise(0))


def _total_delay() -> Column:
    return F.sum(col("days_to_claim") * col("claims"))


def claim_filing_shares(
    spark: SparkSession, source: Source, *, deadlines: Sequence[int] = FILING_DEADLINES
) -> DataFrame:
    """Return the claim count and the rounded percentage filed by each deadline."""
    delays = Portfolio.of(spark, source).delays()
    share_cols = [
        rounded_percent(_claims_filed_within(days), _claim_count()).alias(
            f"within_{days}_days"
        )
        for days in deadlines
    ]
    return delays.agg(_claim_count().alias("total_claims"), *share_cols)


def claim_timing_distribution(
    spark: SparkSession, source: Source, *, deadlines: Sequence[int] = FILING_DEADLINES
) -> DataFrame:
    """Return the share filed by each deadline and the mean and median delay (rounded; null if no claims)."""
    delays = Portfolio.of(spark, source).delays()
    share_cols = [
        rounded_percent(_claims_filed_within(days), _claim_count()).alias(
            f"within_{days}_days_pct"
        )
        for days in deadlines
    ]
    return delays.agg(
        _claim_count().alias("total_claims"),
        *share_cols,
        rounded_ratio(_total_delay(), _claim_count()).alias("avg_days_to_claim"),
        delay_quantile(0.5).alias("median_days_to_claim"),
    )


def claim_timing_unrounded(
    spark: SparkSession, source: Source, *, deadlines: Sequence[int] = FILING_DEADLINES
) -> DataFrame:
    """Return the :func:`claim_timing_distribution` metrics for export (unrounded; zero if no claims)."""
    delays = Portfolio.of(spark, source).delays()
    share_cols = [
        percent(_claims_filed_within(days), _claim_count()).alias(
            f"within_{days}_days_pct"
        )
        for days in deadlines
    ]
    return delays.agg(
        _claim_count().alias("total_claims"),
        *share_cols,
        try_divide(_total_delay(), _claim_count()).alias("avg_days_to_claim"),
        delay_quantile(0.5).alias("median_days_to_claim"),
    ).fillna(0)


def claim_timing_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize claim delays for each catalog product, to distinguish early failures from wear."""
    portfolio = Portfolio.of(spark, source)
    quantiles = delay_quantile([0.25, 0.5, 0.9])
    return (
        portfolio.delays("product_id")
        .groupBy("product_id")
        .agg(
            _claim_count().alias("total_claims"),
            percent(_claims_filed_within(90), _claim_count()).alias(
                "within_90_days_pct"
            ),
            (_total_delay() / _claim_count()).alias("avg_days"),
            quantiles[0].alias("p25_days"),
            quantiles[1].alias("median_days"),
            quantiles[2].alias("p90_days"),
        )
        .join(portfolio.products, "product_id", "left_semi")
    )


def open_claim_backlog(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF, overdue_days: int = 30
) -> DataFrame:
    """Return the count and age of open claims on ``as_of``, by country of sale and repair state.

    Claims with no matching sale or store still need processing, so they are grouped under a null country.
    Undated claims are counted but have a null age. A missing or free-text status does not confirm that a claim
    is closed, so those claims are reported under the ``unknown`` state.
    """
    portfolio = Portfolio.of(spark, source)
    age_days = datediff(lit(as_of), "claim_date")
    open_claims = (
        portfolio.distinct(WARRANTY)
        .withColumn(
            "repair_state",
            coalesce(repair_state(col("repair_status")), lit(UNKNOWN_STATE)),
        )
        .filter(
            col("repair_state").isin(*OPEN_STATES, UNKNOWN_STATE)
            & (age_days.isNull() | (age_days >= 0))
        )
    )
    return (
        portfolio.with_store(
            portfolio.join_claims(open_claims, portfolio.claimed_sales, "left")
        )
        .groupBy("country", "repair_state")
        .agg(
            count("*").alias("open_claims"),
            count_if(age_days > overdue_days).alias("overdue_claims"),
            median(age_days).alias("median_age_days"),
            F.max(age_days).alias("oldest_age_days"),
        )
    )

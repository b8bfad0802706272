"""Stress test scenarios that increase portfolio claims while holding sales constant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from claimtally.defaults import GROWTH_SCENARIOS
from claimtally.functions.ratios import rounded_ratio
from claimtally.operators.portfolio import Portfolio, Source


def claim_growth_scenarios(
    spark: SparkSession,
    source: Source,
    *,
    growth_pcts: Sequence[int] = GROWTH_SCENARIOS,
) -> DataFrame:
    """Return one row with the claim count and claim rate under each growth scenario, using HALF_UP rounding."""
    portfolio_totals = Portfolio.of(spark, source).grand_total()
    claims_x100_by_growth = {
        growth: col("total_claims") * (100 + growth) for growth in growth_pcts
    }
    claim_columns = {
        f"claims_under_{growth}pct_growth": rounded_ratio(
            claims_x100, lit(100), places=0
        ).cast("long")
        for growth, claims_x100 in claims_x100_by_growth.items()
    }
    rate_columns = {
        f"claim_rate_{growth}pct_growth": rounded_ratio(claims_x100, "total_sales")
        for growth, claims_x100 in claims_x100_by_growth.items()
    }
    return portfolio_totals.withColumns(claim_columns | rate_columns)


def stress_test_results(
    spark: SparkSession,
    source: Source,
    *,
    growth_pcts: Sequence[int] = GROWTH_SCENARIOS,
) -> DataFrame:
    """Return one row per scenario with adjusted claims, claim rate and incremental claims, using HALF_EVEN rounding."""
    portfolio_totals = Portfolio.of(spark, source).grand_total()
    incremental_claims_x100 = col("total_claims") * col("scenario_growth_pct")
    adjusted_claims_x100 = col("total_claims") * 100 + incremental_claims_x100
    return portfolio_totals.withColumn(
        "scenario_growth_pct", explode(lit(list(growth_pcts)))
    ).select(
        "scenario_growth_pct",
        rounded_ratio(adjusted_claims_x100, lit(100), 0, half_even=True)
        .cast("long")
        .alias("adjusted_claims"),
        rounded_ratio(adjusted_claims_x100, "total_sales", half_even=True).alias(
            "new_claim_rate_pct"
        ),
        rounded_ratio(incremental_claims_x100, lit(100), 0, half_even=True)
        .cast("long")
        .alias("incremental_claims"),
    )

"""Adding up the measures of sales, and comparing segments with the portfolio that they make up."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from claimtally.functions.ratios import (
    ColumnOrName,
    percent,
    rounded_percent,
    rounded_percent_gap,
)
from claimtally.schema import MONEY

# Figures that can be summed over any set of sales, at any grain. Units and revenue are null, not zero,
# where no sale has a value.
MEASURES = (
    "sales_exposure",
    "sales_with_quantity",
    "units_sold",
    "revenue",
    "claims",
    "sales_with_claim",
)


def measure_sums(rows: DataFrame) -> list[Column]:
    return [F.sum(name).alias(name) for name in rows.columns if name in MEASURES]


def totals(rows: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sum the measures that ``rows`` has, per group. Those that a report does not use are pruned."""
    return rows.groupBy(*keys).agg(*measure_sums(rows))


def with_revenue(rows: DataFrame) -> DataFrame:
    """Value ``units_sold`` at the current catalog ``price``; there is no price history."""
    return rows.withColumn("revenue", (col("units_sold") * col("price")).cast(MONEY))


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of the frames, matched by column name; a column that a frame lacks is null."""
    return reduce(
        lambda upper, lower: upper.unionByName(lower, allowMissingColumns=True), frames
    )


def combine_single_rows(*single_rows: DataFrame) -> DataFrame:
    """One row with the columns of several one-row frames."""
    stacked = union_by_name(single_rows)
    return stacked.agg(*[F.max(name).alias(name) for name in stacked.columns])


def compare_to_portfolio(segments: DataFrame, *within: str) -> DataFrame:
    """Compare each segment's claim rate with the rate of all segments together, unrounded.

    The segments must cover every sale once (per value of ``within``), so filter them afterwards. The
    portfolio is then their sum and needs no second pass over the sales. They meet in one window: pass one
    row per store, product or coarser group, with unknown ids already folded into one.

    ``relative_risk_index`` weights the excess rate with the square root of exposure, so that a small
    segment needs a larger excess to stand out.
    """
    everything = Window.partitionBy(*within)
    rate = percent("claims", "sales_exposure")
    difference = rate - percent("portfolio_claims", "portfolio_sales")
    return segments.withColumns(
        {
            "portfolio_sales": F.sum("sales_exposure").over(everything),
            "portfolio_claims": F.sum("claims").over(everything),
        }
    ).withColumns(
        {
            "claim_rate_pct": rate,
            "difference_from_portfolio_pct_points": difference,
            "relative_risk_index": difference * sqrt("sales_exposure"),
        }
    )


def compare_to_portfolio_rounded(segments: DataFrame) -> DataFrame:
    """As :func:`against_portfolio`, with each of the three figures rounded last, to two decimals."""
    return compare_to_portfolio(segments).withColumns(
        {
            "claim_rate_pct": rounded_percent("claims", "sales_exposure"),
            "difference_from_portfolio_pct_points": rounded_percent_gap(
                "claims", "sales_exposure", "portfolio_claims", "portfolio_sales"
            ),
            "relative_risk_index": F.round("relative_risk_index", 2),
        }
    )

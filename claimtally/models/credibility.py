"""Poisson-gamma credibility model that shrinks claim rates of low-exposure segments toward the portfolio rate."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, log, log1p, posexplode

from claimtally.functions.statistics import log_rising_factorial
from claimtally.operators.portfolio import Portfolio, Source
from claimtally.operators.totals import totals
from claimtally.sources.storage import materialise

_PRIOR_EXPOSURE_RANGE = (1.0, 1_000_000.0)

# Each grid search step evaluates this many candidates at once and narrows to the two intervals around the best.
# Three steps over the range above give a resolution of 0.02%.
_GRID_SIZE = 65
_SEARCH_STEPS = 3


def fit_prior_exposure(segments: DataFrame, portfolio_rate: float) -> float:
    """Estimate the prior exposure (the weight of the portfolio rate, in sales) by maximum likelihood.

    The estimate is large when segments differ only by sampling noise. Returns the upper bound if there are no claims.
    """
    low, high = _PRIOR_EXPOSURE_RANGE
    if not portfolio_rate:
        return high
    sales = col("sales_exposure")
    claims = col("claims")
    prior = col("prior")
    shape = prior * portfolio_rate
    # The negative binomial log-likelihood, without the terms that do not depend on the prior.
    log_likelihood = (
        log_rising_factorial(shape, claims)
        - claims * log(prior + sales)
        - shape * log1p(sales / prior)
    )
    segment_counts = segments.groupBy(sales, claims).count()
    for _ in range(_SEARCH_STEPS):
        candidates = np.geomspace(low, high, _GRID_SIZE).tolist()
        best_index = (
            segment_counts.select(
                "*", posexplode(lit(candidates)).alias("candidate", "prior")
            )
            .groupBy("candidate")
            .agg(F.sum(col("count") * log_likelihood).alias("likelihood"))
            .orderBy(desc("likelihood"), desc("candidate"))
            .first()["candidate"]
        )
        low = candidates[max(best_index - 1, 0)]
        high = candidates[min(best_index + 1, _GRID_SIZE - 1)]
    return candidates[best_index]


def credibility_weighted_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the claim rate per product and country, blended with the portfolio rate by credibility weight."""
    portfolio = Portfolio.of(spark, source)
    sales = portfolio.experience("store_id", "product_id").join(
        portfolio.stores, "store_id"
    )
    segments = totals(sales, "product_id", "country").join(
        portfolio.products, "product_id"
    )
    segments = materialise(
        segments.select("product_id", "country", "sales_exposure", "claims"), "segments"
    )
    portfolio_rate = (
        segments.agg(F.sum("claims") / F.sum("sales_exposure")).first()[0] or 0.0
    )
    prior_exposure = fit_prior_exposure(segments, portfolio_rate)
    posterior_exposure = col("sales_exposure") + prior_exposure
    return segments.withColumns(
        {
            "prior_exposure": lit(prior_exposure),
            "credibility": col("sales_exposure") / posterior_exposure,
            "credible_rate_pct": 100
            * (col("claims") + prior_exposure * portfolio_rate)
            / posterior_exposure,
        }
    )

"""Anomaly detection for monthly store activity.

The baseline combines each store's own history with the behaviour of all stores in the same month. Chain-wide
effects, such as a product launch, a partial month or a repair backlog, are therefore not flagged as
store-level anomalies.
"""

from __future__ import annotations

from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    coalesce,
    col,
    count,
    datediff,
    desc,
    greatest,
    lag,
    lit,
    max_by,
    nullifzero,
    percentile,
    row_number,
    sqrt,
    when,
    zeroifnull,
)

from claimtally.defaults import AS_OF
from claimtally.functions.dates import month_start
from claimtally.functions.rules import has_valid_date
from claimtally.functions.statistics import poisson_deviance
from claimtally.functions.text import repair_state
from claimtally.models.demand import with_expected_sales
from claimtally.operators.calendar import fill_months
from claimtally.operators.portfolio import Portfolio, Source
from claimtally.operators.totals import union_by_name
from claimtally.reports.timing import FILING_DEADLINES
from claimtally.schema import WARRANTY
from claimtally.sources.storage import materialise

_SIGNALS = ("volume", "mix", "timing", "outcome")

# Minimum fraction of a store's months assumed to be inliers.
_INLIER_FRACTION = 0.8


def _count_observations(
    portfolio: Portfolio, start: date | None, as_of: date
) -> DataFrame:
    """Count observations per signal, store, month and level: sales by category, claims by delay and repair state.

    Sales are assigned to a month by sale date, and claims by filing date.
    """
    sales = portfolio.with_product(
        portfolio.volume("store_id", "product_id", "sale_date")
    ).select(
        "store_id",
        col("sale_date").alias("day"),
        col("sales_exposure").alias("observed"),
        lit("mix").alias("signal"),
        coalesce("category_id", lit("")).alias("level"),
    )
    delay = datediff("claim_date", "sale_date")
    deadlines_missed = sum(
        (delay > days).cast("int") for days in (-1, *FILING_DEADLINES)
    )
    claims = (
        portfolio.join_claims(portfolio.distinct(WARRANTY), portfolio.claimed_sales)
        .select(
            "store_id",
            col("claim_date").alias("day"),
            lit(1).alias("observed"),
            coalesce(deadlines_missed.cast("string"), lit("")).alias("timing"),
            coalesce(repair_state(col("repair_status")), lit("")).alias("outcome"),
        )
        .unpivot(
            ["store_id", "day", "observed"], ["timing", "outcome"], "signal", "level"
        )
    )
    return (
        sales.unionByName(claims)
        .filter(has_valid_date("day", start) & (col("day") <= as_of))
        .groupBy("signal", "store_id", month_start("day").alias("month"), "level")
        .agg(F.sum("observed").alias("observed"))
        .join(portfolio.stores.select("store_id"), "store_id")
    )


def _compute_volume_deviance(observations: DataFrame, as_of: date) -> DataFrame:
    """Compute the deviance of monthly sales from the demand model. Only the first month of a closure is reported."""
    sales = observations.filter(col("signal") == "mix").groupBy("store_id", "month")
    calendar = fill_months(
        sales.agg(F.sum("observed").alias("sales")), "store_id", "month", as_of
    )
    calendar = calendar.withColumn(
        "chain_sales", F.sum("sales").over(Window.partitionBy("month"))
    )
    was_trading = lag("trading").over(Window.partitionBy("store_id").orderBy("month"))
    return (
        with_expected_sales(calendar)
        .withColumn("was_trading", was_trading)
        .filter(col("trading") | col("was_trading"))
        .select(
            lit("volume").alias("signal"),
            "store_id",
            "month",
            col("sales").alias("observed"),
            col("expected_sales").alias("expected"),
            poisson_deviance(col("sales"), col("expected_sales")).alias("deviance"),
            lit(1).alias("freedom"),
        )
    )


def _compute_composition_deviance(observations: DataFrame) -> DataFrame:
    """Compute the likelihood-ratio statistic for each store-month's distribution over a signal's levels.

    The expected distribution is the store's baseline, adjusted for the chain-wide shift in that month.
    """

    def sum_over(*keys: str) -> Column:
        return F.sum("observed").over(Window.partitionBy("signal", *keys))

    def aggregate_by(*keys: str) -> DataFrame:
        return observations.groupBy("signal", *keys).agg(
            F.sum("observed").alias("observed")
        )

    baseline = aggregate_by("store_id", "level").withColumnRenamed("observed", "usual")
    month_effects = aggregate_by("month", "level").select(
        "signal", "month", "level", (col("observed") / sum_over("level")).alias("tilt")
    )
    group_keys = ["signal", "store_id", "month"]
    weight = col("usual") * col("tilt")
    expected = (
        sum_over("store_id", "month")
        * weight
        / F.sum(weight).over(Window.partitionBy(group_keys))
    )
    # Expand each store-month to the store's levels so that levels with zero observations also contribute.
    return (
        observations.select(group_keys)
        .distinct()
        .join(baseline, ["signal", "store_id"])
        .join(month_effects, ["signal", "month", "level"])
        .join(observations, [*group_keys, "level"], "left")
        .withColumns({"observed": zeroifnull("observed"), "expected": expected})
        .groupBy(group_keys)
        .agg(
            F.sum("observed").alias("observed"),
            F.sum(poisson_deviance(col("observed"), col("expected"))).alias("deviance"),
            (count("*") - 1).alias("freedom"),
        )
    )


def _with_anomaly_score(deviances: DataFrame) -> DataFrame:
    """Add ``score``: the deviance as a z-score, floored at 0.

    The Wilson-Hilferty cube-root transform makes a chi-squared value approximately normal. That covers only
    sampling noise, so routine variation would flag every month of a large store. To correct for this
    overdispersion, the scale is increased until most of the store's months are inliers.
    """
    degrees_of_freedom = nullifzero("freedom")
    cube_root = cbrt(col("deviance") / degrees_of_freedom)
    variance = 2 / (9 * degrees_of_freedom)
    mean, stddev = 1 - variance, sqrt(variance)
    inlier_threshold = mean + NormalDist().inv_cdf(_INLIER_FRACTION) * stddev
    # A month with only one possible level has zero degrees of freedom and is treated as an inlier.
    threshold_ratio = zeroifnull(cube_root / inlier_threshold)
    scale = percentile(threshold_ratio, _INLIER_FRACTION).over(
        Window.partitionBy("signal", "store_id")
    )
    score = (cube_root / greatest(scale, lit(1.0)) - mean) / stddev
    return deviances.withColumn("score", greatest(score, lit(0.0)))


def unusual_store_months(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    as_of: date = AS_OF,
    threshold: float = 4.0,
) -> DataFrame:
    """Rank store-months by anomalies in sales volume, product mix, claim timing and repair outcomes.

    Each signal is scored in standard deviations of the store's own variation, so scores are comparable across
    store sizes. ``anomaly_score`` is the Euclidean norm of the four scores, ``main_signal`` is the highest-scoring
    signal, and ``needs_review`` flags an ``anomaly_score`` of at least ``threshold``. Uses all rows with a valid
    date up to ``as_of``, with ``start`` as an optional lower bound.
    """
    portfolio = Portfolio.of(spark, source)
    observations = materialise(
        _count_observations(portfolio, start, as_of), "store-observations"
    )
    deviances = union_by_name(
        [
            _compute_volume_deviance(observations, as_of),
            _compute_composition_deviance(observations),
        ]
    )

    def get_metric(signal: str, metric: str) -> Column:
        return zeroifnull(F.max(when(col("signal") == signal, col(metric))))

    rank_window = Window.orderBy(desc("anomaly_score"), "store_id", "month")
    return (
        _with_anomaly_score(deviances)
        .groupBy("store_id", "month")
        .agg(
            get_metric("volume", "observed").alias("sales"),
            get_metric("volume", "expected").alias("expected_sales"),
            get_metric("timing", "observed").alias("claims_filed"),
            *[
                get_metric(signal, "score").alias(f"{signal}_score")
                for signal in _SIGNALS
            ],
            F.round(sqrt(F.sum(col("score") ** 2)), 6).alias("anomaly_score"),
            max_by("signal", nullifzero("score")).alias("main_signal"),
        )
        .withColumn("needs_review", col("anomaly_score") >= threshold)
        .withColumn("review_rank", row_number().over(rank_window))
    )

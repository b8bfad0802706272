"""Propensity model for the probability that a sale results in a claim within its first year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    floor,
    least,
    lit,
    log2,
    try_divide,
    when,
    zeroifnull,
)

from claimtally.defaults import FIRST_YEAR_DAYS
from claimtally.functions.bands import exact_age_band
from claimtally.models.factors import fit_in_sweeps, with_rate
from claimtally.operators.portfolio import Portfolio, Source
from claimtally.schema import SALES
from claimtally.sources.editions import OutputFolder

# Attributes ordered from coarse to fine, each with the claim count at which a level reaches 50% credibility.
# With a single sweep in this order, products fit the residual of their category and stores that of their
# country, so a new product or store falls back to its category or country rate.
_PRIOR_CLAIMS = {
    "quantity_band": 1,
    "category_id": 1,
    "age_band": 5,
    "country": 20,
    "product_id": 10,
    "store_id": 20,
}
_ATTRIBUTES = list(_PRIOR_CLAIMS)

# Orders of at least this many units share the top quantity band.
_BULK_QUANTITY = 32


def _with_features(portfolio: Portfolio, sales: DataFrame) -> DataFrame:
    """Add features using only data known on the sale date. Quantity bands are 0.5 wide on a log2 scale."""
    quantity_band = floor(2 * log2(least("quantity", lit(_BULK_QUANTITY))))
    return portfolio.with_product(portfolio.with_store(sales)).withColumns(
        {
            "quantity_band": when(col("quantity") > 0, quantity_band),
            "age_band": exact_age_band(),
            "product_id": when(col("known_product"), col("product_id")),
            "store_id": when(col("known_store"), col("store_id")),
        }
    )


def _labelled_sales(portfolio: Portfolio) -> DataFrame:
    in_first_year = datediff("first_claim_date", "sale_date") <= FIRST_YEAR_DAYS
    return portfolio.sales_with_first_claim.withColumn(
        "claimed", in_first_year.eqNullSafe(True)
    )


def _scored(portfolio: Portfolio, sales: DataFrame, model: DataFrame) -> DataFrame:
    rated_sales = with_rate(_with_features(portfolio, sales), model, _ATTRIBUTES)
    return rated_sales.withColumn("claim_probability", least("rate", lit(1.0)))


def learn_propensity(spark: SparkSession, source: Source) -> DataFrame:
    """Train the model on all sales in the source and return it as a table of factors."""
    portfolio = Portfolio.of(spark, source)
    cells = (
        _with_features(portfolio, _labelled_sales(portfolio))
        .groupBy(_ATTRIBUTES)
        .agg(count("*").alias("sales_exposure"), count_if("claimed").alias("claims"))
    )
    return fit_in_sweeps(cells, _ATTRIBUTES, sweeps=1, prior_claims=_PRIOR_CLAIMS)


def score_sales(spark: SparkSession, source: Source, model_dir: str) -> DataFrame:
    """Score every sale in the source with a previously published model. Does not require claims data."""
    portfolio = Portfolio.of(spark, source)
    model = OutputFolder(spark, model_dir).read("model")
    return _scored(portfolio, portfolio.distinct(SALES), model).select(
        "sale_id", "claim_probability"
    )


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row of ranking and calibration metrics for ``claim_probability`` against ``claimed``.

    ROC AUC is exact. Distinct probabilities are ranked within narrow bands, and then the bands (at most 10,001)
    are ranked globally, which avoids sorting all probabilities in a single partition.
    """
    probability = col("claim_probability")
    score_totals = scores.groupBy(probability).agg(
        count_if("claimed").alias("positives"),
        count_if(~col("claimed")).alias("negatives"),
        F.sum(probability).alias("predicted"),
        F.sum((probability - col("claimed").cast("int")) ** 2).alias("squared_error"),
    )
    band = floor(probability * 10_000).alias("band")
    negatives_below = (
        F.sum("negatives").over(Window.partitionBy("band").orderBy(probability))
        - col("negatives") / 2
    )
    score_totals = score_totals.select("*", band).withColumn(
        "pairs_within", col("positives") * negatives_below
    )
    metric_columns = (
        "positives",
        "negatives",
        "predicted",
        "squared_error",
        "pairs_within",
    )
    band_totals = score_totals.groupBy("band").agg(
        *[F.sum(name).alias(name) for name in metric_columns]
    )
    negatives_in_lower_bands = F.sum("negatives").over(Window.orderBy("band")) - col(
        "negatives"
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    concordant_pairs = F.sum(
        col("pairs_within") + col("positives").cast("double") * col("in_lower_bands")
    )
    return band_totals.withColumn("in_lower_bands", negatives_in_lower_bands).agg(
        zeroifnull(positives + negatives).alias("sales"),
        zeroifnull(positives).alias("claimed_sales"),
        (positives / (positives + negatives)).alias("claimed_share"),
        (F.sum("predicted") / (positives + negatives)).alias("mean_probability"),
        try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "area_under_roc"
        ),
        (F.sum("squared_error") / (positives + negatives)).alias("brier_score"),
    )


def claim_propensity_scores(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    score_from: date = date(2023, 10, 1),
) -> DataFrame:
    """Train on sales before ``score_from`` and return scores and observed labels for sales from that date on.

    Publishes ``model`` for :func:`score_sales`, ``scores``, and ``holdout_quality``. The holdout covers only the first
    year of scored sales, because later sales have an incomplete claim window.
    """
    portfolio = Portfolio.of(spark, source)
    training_portfolio = portfolio.where_sales(col("sale_date") < score_from)
    scoring_portfolio = portfolio.where_sales(col("sale_date") >= score_from)
    with OutputFolder(spark, output_dir).publish(
        score_from=score_from.isoformat()
    ) as writer:
        model = writer.write(
            "model", learn_propensity(spark, training_portfolio).coalesce(1)
        )
        scored_sales = _scored(
            scoring_portfolio, _labelled_sales(scoring_portfolio), model
        )
        scores = writer.write(
            "scores",
            scored_sales.select("sale_id", "sale_date", "claimed", "claim_probability"),
        )
        holdout = scores.filter(col("sale_date") < add_months(lit(score_from), 12))
        writer.write("holdout_quality", evaluate_scores(holdout))
    return scores.drop("sale_date")

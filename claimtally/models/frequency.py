"""Claim frequency models that estimate each effect while controlling for the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimtally.functions.bands import catalog_price_band, exact_age_band
from claimtally.models.factors import (
    BASE_RATE,
    fit_in_sweeps,
    fit_to_tolerance,
    with_rate,
)
from claimtally.operators.portfolio import Portfolio, Source
from claimtally.operators.totals import totals
from claimtally.sources.editions import OutputFolder

_RATING_ATTRIBUTES = ("category_id", "country", "price_band", "age_band")


def store_product_relativities(
    spark: SparkSession, source: Source, *, sweeps: int = 10
) -> DataFrame:
    """Estimate separate product and store effects on claim frequency.

    Each sweep updates products first and stores last, so each store's expected claims equal its observed claims.
    A ``relativity`` of 1.2 means 20% more claims, all else being equal.
    """
    portfolio = Portfolio.of(spark, source)
    cells = (
        totals(portfolio.experience("store_id", "product_id"), "store_id", "product_id")
        .join(portfolio.stores.select("store_id"), "store_id")
        .join(portfolio.products.select("product_id"), "product_id")
        .withColumnsRenamed({"product_id": "product", "store_id": "store"})
    )
    return (
        fit_in_sweeps(cells, ["product", "store"], sweeps)
        .filter(col("attribute") != BASE_RATE)
        .withColumnsRenamed(
            {"attribute": "group_type", "level": "group_id", "factor": "relativity"}
        )
    )


def claim_frequency_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    tolerance: float = 0.005,
    max_steps: int = 2_000,
) -> DataFrame:
    """Fit a Poisson model on category, country, price band and product age, and return its rating cells.

    Excludes sales with an unknown store or an unpriced product, and sales dated before the product launch.
    Publishes ``cells`` and ``factors`` (the base rate and the factor for each level).
    """
    portfolio = Portfolio.of(spark, source)
    sales = (
        portfolio.experience("store_id", "product_id", "sale_date")
        .join(portfolio.stores, "store_id")
        .join(portfolio.products.dropna(subset="price"), "product_id")
        .filter(col("sale_date") >= col("launch_date"))
        .withColumns({"price_band": catalog_price_band(), "age_band": exact_age_band()})
    )
    observed = totals(sales, *_RATING_ATTRIBUTES).select(
        *_RATING_ATTRIBUTES, "sales_exposure", "claims"
    )
    with OutputFolder(spark, output_dir).publish() as writer:
        cells = writer.write("cells", observed)
        factors = fit_to_tolerance(cells, _RATING_ATTRIBUTES, tolerance, max_steps)
        writer.write("factors", factors.coalesce(1))
    return with_rate(cells, factors, _RATING_ATTRIBUTES).select(
        *cells.columns, (col("sales_exposure") * col("rate")).alias("expected_claims")
    )

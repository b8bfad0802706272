"""Approximate monitoring metrics based on fixed-size sketches, which avoid shuffling every sale ID."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    datediff,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    unhex,
    when,
    xxhash64,
    year,
)

from claimtally.operators.portfolio import Portfolio, Source
from claimtally.schema import SALES, WARRANTY
from claimtally.sources.editions import OutputFolder

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# Per-partition sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 64

# Labels for the country and year grouping sets, indexed by Spark's grouping ID.
_SCOPES = ["country_year", "country", "year", "all"]


def exposure_sketches(spark: SparkSession, source: Source) -> DataFrame:
    """Return stored row counts and HyperLogLog sketches of sale and product IDs by country and year.

    Sketches ignore duplicates, so sketches from later batches can be appended as new rows.
    """
    portfolio = Portfolio.of(spark, source)
    # Hash the IDs first because the sketch skips empty strings.
    product_hash = when(col("product_id").isNotNull(), xxhash64("product_id"))
    return (
        portfolio.with_store(portfolio.stored(SALES))
        .groupBy("country", year("sale_date").alias("sale_year"))
        .agg(
            count("*").alias("stored_rows"),
            hll_sketch_agg(xxhash64("sale_id"), _HLL_PRECISION).alias("sale_sketch"),
            hll_sketch_agg(product_hash, _HLL_PRECISION).alias("product_sketch"),
        )
    )


def estimate_exposure(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sales and products for each country and year grouping set, using only the sketches."""
    return (
        sketches.cube("country", "sale_year")
        .agg(
            get(lit(_SCOPES), grouping_id().cast("int")).alias("scope"),
            F.sum("stored_rows").alias("stored_rows"),
            hll_sketch_estimate(hll_union_agg("sale_sketch")).alias("approx_sales"),
            hll_sketch_estimate(hll_union_agg("product_sketch")).alias(
                "approx_products"
            ),
        )
        .select(
            "scope",
            "country",
            "sale_year",
            "stored_rows",
            "approx_sales",
            "approx_products",
        )
    )


def approx_sales_exposure(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the ``exposure_sketches`` table and estimate distinct sales and products from it."""
    with OutputFolder(spark, output_dir).publish() as version:
        sketches = version.write("exposure_sketches", exposure_sketches(spark, source))
    return estimate_exposure(sketches)


def approx_claim_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile claim delay by category and sale year."""
    portfolio = Portfolio.of(spark, source)
    claims = portfolio.join_claims(
        portfolio.distinct(WARRANTY, "sale_id", "claim_date"), portfolio.claimed_sales
    )
    delay = datediff("claim_date", "sale_date")
    quantiles = percentile_approx(delay, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        portfolio.with_catalog(claims)
        .filter(col("known_category") & (delay >= 0))
        .groupBy("category_id", year("sale_date").alias("sale_year"))
        .agg(
            count("*").alias("total_claims"),
            quantiles[0].alias("p50_days"),
            quantiles[1].alias("p90_days"),
            quantiles[2].alias("p99_days"),
        )
    )


def frequent_store_products(
    spark: SparkSession, source: Source, *, min_share: float = 0.001
) -> DataFrame:
    """Find store-product pairs that account for at least ``min_share`` of the stored rows, in one pass.

    A frequent-items sketch with ``m`` counters has an error below ``4 / m`` of the row count. The sketch is
    sized for an error of ``min_share / 4`` and filtered at ``0.75 * min_share``, so every frequent pair is
    reported and no reported pair has a share below ``min_share / 2``.
    """
    num_counters = lit(math.ceil(16 / min_share))
    top_k = lit(math.ceil(2 / min_share))
    sales = (
        Portfolio.of(spark, source)
        .stored(SALES)
        .dropna(subset=["store_id", "product_id"])
    )
    # The sketch only accepts primitive types. Hex-encode store_id so it cannot contain the separator.
    pair_key = concat_ws(":", F.hex("store_id"), "product_id")
    partial_sketches = sales.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        call_function("approx_top_k_accumulate", pair_key, num_counters).alias(
            "sketch"
        ),
        count("*").alias("rows"),
    )
    # Group by a constant so empty input yields no rows; Spark cannot combine zero sketches.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", "sketch", num_counters).alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    key_parts = split("item", ":", 2)
    return (
        merged.select(
            "rows", inline(call_function("approx_top_k_estimate", "sketch", top_k))
        )
        .filter(col("count") >= 0.75 * min_share * col("rows"))
        .select(
            unhex(key_parts[0]).cast("string").alias("store_id"),
            key_parts[1].alias("product_id"),
            col("count").alias("approx_rows"),
        )
    )

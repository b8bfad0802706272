"""Cluster stores into peer groups by product mix for like-for-like comparison."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from claimtally.concurrency import JobPool
from claimtally.defaults import MIN_EXPOSURE
from claimtally.operators.portfolio import Portfolio, Source
from claimtally.sources.editions import OutputFolder

_MAX_CATEGORIES = 1_000
_CENTRE_SCHEMA = pa.schema(
    {"peer_group": pa.int32(), "category_id": pa.string(), "mean_share": pa.float64()}
)


def _build_store_profiles(
    portfolio: Portfolio, category_ids: list[str], min_exposure: int
) -> DataFrame:
    """Build a ``features`` array per store with each category's share of its categorised sales."""
    sales = portfolio.with_catalog(portfolio.volume("store_id", "product_id")).filter(
        "known_category"
    )
    exposure = F.sum("sales_exposure")
    shares = [
        F.sum(
            when(col("category_id") == category_id, col("sales_exposure")).otherwise(0)
        )
        / exposure
        for category_id in category_ids
    ]
    return (
        sales.join(portfolio.stores, "store_id", "left_semi")
        .groupBy("store_id")
        .agg(
            exposure.alias("sales_exposure"),
            array(*shares).cast("array<double>").alias("features"),
        )
        .filter(col("sales_exposure") >= min_exposure)
        .orderBy("store_id")
    )


def _fit_best_centres(
    profiles: DataFrame, groups: int, attempts: int
) -> list[list[float]]:
    """Run k-means with several seeds and select the fit with the most non-empty clusters, then the lowest cost."""
    distinct_profiles = profiles.select("features").distinct().take(groups + 1)
    if len(distinct_profiles) <= groups:
        return sorted(row.features for row in distinct_profiles)
    vectors = profiles.select(array_to_vector("features").alias("features"))

    def fit_kmeans(seed: int) -> tuple[int, float, list[list[float]]]:
        model = KMeans(k=groups, seed=seed, tol=1e-12, maxIter=500).fit(vectors)
        clusters = zip(model.clusterCenters(), model.summary.clusterSizes)
        centres = sorted(centre.tolist() for centre, size in clusters if size)
        return -len(centres), model.summary.trainingCost, centres

    with JobPool(profiles.sparkSession) as pool:
        return min(pool.map(fit_kmeans, range(attempts)))[-1]


def _distance_to(centre: Column) -> Column:
    squared_diffs = zip_with(
        "features", centre, lambda share, mean: (share - mean) * (share - mean)
    )
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def store_mix_clusters(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    groups: int = 5,
    min_exposure: int = MIN_EXPOSURE,
    attempts: int = 4,
) -> DataFrame:
    """Return the peer group and distance to its centre for each store with at least ``min_exposure`` sales.

    Publishes ``store_profiles`` and ``group_profiles`` (the mean share of each category in each group).
    """
    portfolio = Portfolio.of(spark, source)
    category_ids = sorted(
        row.category_id for row in portfolio.categories.take(_MAX_CATEGORIES + 1)
    )
    if len(category_ids) > _MAX_CATEGORIES:
        raise ValueError(
            f"A store's mix can span at most {_MAX_CATEGORIES} categories."
        )
    with OutputFolder(spark, output_dir).publish(category_ids=category_ids) as writer:
        profiles = writer.write(
            "store_profiles",
            _build_store_profiles(portfolio, category_ids, min_exposure),
        )
        centres = _fit_best_centres(profiles, groups, attempts)
        centre_rows = [
            {"peer_group": group, "category_id": category_id, "mean_share": share}
            for group, centre in enumerate(centres)
            for category_id, share in zip(category_ids, centre)
        ]
        group_profiles = spark.createDataFrame(
            pa.Table.from_pylist(centre_rows, _CENTRE_SCHEMA)
        )
        writer.write("group_profiles", group_profiles.coalesce(1))
    distances = transform(lit(centres).cast("array<array<double>>"), _distance_to)
    min_distance = array_min("distances")
    return profiles.withColumn("distances", distances).select(
        "store_id",
        "sales_exposure",
        (array_position("distances", min_distance) - 1).cast("int").alias("peer_group"),
        min_distance.alias("distance_to_centre"),
    )

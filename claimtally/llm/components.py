"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from claimtally.llm.frames import Store, prepare_for_skew_join


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree one."""
    degrees = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("root").alias("least"))
    )
    return (
        degrees.filter((col("degree") > 1) & (col("least") < col("node"))).count() == 0
    )


def _run_star_contraction_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger (large-star), then smaller (small-star) neighbours to its neighbourhood minimum."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    large_star = edges.join(
        prepare_for_skew_join(min_neighbours), "root", "left"
    ).select("node", coalesce("least", "root").alias("root"))
    min_neighbours = large_star.groupBy("node").agg(F.min("root").alias("least"))
    other_neighbours = large_star.join(
        prepare_for_skew_join(min_neighbours), "node"
    ).filter(col("root") != col("least"))
    return (
        min_neighbours.union(other_neighbours.select("root", "least"))
        .toDF("node", "root")
        .distinct()
    )


def find_connected_components(input_edges: DataFrame, materialise: Store) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Neighbourhoods are only ever reduced to a minimum, so no task has to hold all edges of a high-degree node.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = materialise(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialise(_run_star_contraction_step(edges))
    return edges

"""Shared DataFrame helpers for materialising intermediate tables and deriving text digests and row keys."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    sha2,
    substring,
    transform,
    unhex,
)

from claimtally.session import temporary_defaults
from claimtally.sources.storage import new_intermediate_folder, scratch_folder

Store = Callable[[DataFrame], DataFrame]

BROADCAST_ROWS_SETTING = "spark.claimtally.broadcastKeys"
_BROADCAST_ROWS = 100_000
BLOCK_BYTES_SETTING = "spark.claimtally.blockBytes"
_BLOCK_BYTES = 6 << 20

_MATERIALISATION_CONF = {
    # Shuffle files are not reused after the table is written, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Python workers are reused across tasks and retain the memory allocated for their largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}


def store(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that it survives executor loss.

    ``path`` defaults to a new shared work folder.
    """
    spark = frame.sparkSession
    path = path or new_intermediate_folder(spark, "corpus")
    with temporary_defaults(spark, _MATERIALISATION_CONF):
        frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materialises DataFrames in a temporary folder, which is deleted on exit."""
    table_ids = itertools.count()
    with scratch_folder(spark, "corpus") as folder:
        yield lambda frame: store(frame, f"{folder}/{next(table_ids)}")


def get_block_bytes(spark: SparkSession) -> int:
    """Return the bytes of text a task converts to n-grams at once. Memory usage is about 40 times this size."""
    return int(spark.conf.get(BLOCK_BYTES_SETTING, str(_BLOCK_BYTES)))


def choose_shard_count(
    spark: SparkSession, n_entries: int, entries_per_shard: int
) -> int:
    """Return enough shards to bound shard size and use every core. More would only fragment the shuffled rows."""
    return max(
        -(-n_entries // entries_per_shard), 4 * spark.sparkContext.defaultParallelism
    )


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Make an aggregate eligible for skew join optimisation when it is joined back to rows with hot keys.

    Spark splits a skewed join partition only if both sides come directly from a shuffle, so the aggregate's existing
    output partitioning must be hidden from the planner. This coalesce does that without merging any partitions.
    """
    return aggregated.coalesce(
        int(aggregated.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in frame.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(frame: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    name = unique_column_name(frame, "record")
    frame = frame.withColumn(name, struct_col)
    return frame.withColumns(
        {field: col(name)[field] for field in frame.schema[name].dataType.names}
    ).drop(name)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` uses it for every element of an array."""
    return transform(array(value), func)[0]


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def text_digest() -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, used to identify exact duplicates."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def row_key(digest: Column) -> Column:
    """Build a non-null composite key from the text digest and ``doc_id``."""
    return concat(
        digest, coalesce(col("doc_id").cast("string"), lit("")).cast("binary")
    )


def join_one_row_per_key(
    rows: DataFrame, lookup: DataFrame, join_key: str
) -> DataFrame:
    """Join the narrow ``lookup`` table to the wide ``rows``, keeping one arbitrary match per key.

    Rows are deduplicated map-side before the shuffle, so a hot key costs one row per task. A small lookup table
    is broadcast, so unmatched rows are never shuffled.
    """
    if lookup.count() <= int(
        rows.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(_BROADCAST_ROWS))
    ):
        return rows.join(broadcast(lookup), join_key).dropDuplicates([join_key])
    return rows.dropDuplicates([join_key]).join(lookup, join_key)

"""Exact joins and window operations for skewed keys.

Adaptive query execution cannot split a window partition, or a join partition that follows an aggregation.
These operators process hot keys separately, so a single task never receives all the rows of one.
The choice of hot keys affects only the query plan, not the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from claimtally.sources.storage import materialise

HOT_KEY_ROWS_SETTING = "spark.claimtally.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000

# Limits the data collected and broadcast. Any key outside the top 2,000 has under 0.05% of the rows.
_MAX_HOT_KEYS = 2_000

# Expected number of sampled rows for a key at the threshold.
_HOT_KEY_SAMPLE_HITS = 50


def find_hot_keys(rows: DataFrame, key: Column | str) -> list[str | None]:
    """Return the ``key`` values, including null, whose estimated row count reaches ``spark.claimtally.hotKeyRows``."""
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    min_hits = min(threshold, _HOT_KEY_SAMPLE_HITS)
    sample_counts = (
        rows.sample(min_hits / threshold, seed=0)
        .select(key)
        .toDF("key")
        .groupBy("key")
        .count()
    )
    top_keys = (
        sample_counts.filter(col("count") >= min_hits)
        .orderBy(desc("count"), "key")
        .limit(_MAX_HOT_KEYS)
    )
    return [row.key for row in top_keys.collect()]


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame. For a stored table, this is the total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def _is_hot_key(key: str, hot_keys: Sequence[str | None]) -> Column:
    return col(key).isNull() | col(key).isin(
        [value for value in hot_keys if value is not None]
    )


def aggregate_hot_keys(
    rows: DataFrame,
    key: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    hot_keys: Sequence[str | None],
) -> DataFrame:
    """Apply a column-preserving aggregation to hot-key rows only, leaving other rows unchanged."""
    if not hot_keys:
        return rows
    is_hot = _is_hot_key(key, hot_keys)
    return rows.filter(~is_hot).unionByName(aggregate_fn(rows.filter(is_hot)))


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    hot_keys: Sequence[str | None],
) -> DataFrame:
    """Perform a skew-aware ``facts.join(lookup, key, how)``. ``key`` must be unique and non-null in ``lookup``.

    Hot keys use a broadcast join, with at most one lookup row each, so their rows are not shuffled.
    For a right join, every hot key must occur in ``facts``.
    """
    if not hot_keys:
        return facts.join(lookup, key, how)
    is_hot = _is_hot_key(key, hot_keys)
    non_hot_joined = facts.filter(~is_hot).join(lookup.filter(~is_hot), key, how)
    hot_joined = facts.filter(is_hot).join(
        broadcast(lookup.filter(is_hot)), key, "inner" if how == "right" else how
    )
    return non_hot_joined.unionByName(hot_joined)


def mark_last(
    rows: DataFrame, key: str, order: Sequence[str], hot_keys: Sequence[str | None]
) -> DataFrame:
    """Add an ``is_last`` flag marking the last row per key. ``order`` must uniquely identify a row.

    Each row with a null key is treated as its own group, so it is always flagged.
    """
    is_hot = _is_hot_key(key, hot_keys)
    salt = when(is_hot, xxhash64(*order))
    is_last = (
        row_number().over(Window.partitionBy(key, salt).orderBy(*map(desc, order))) == 1
    )
    df = rows
    if hot_keys:
        last_per_hot_key = (
            rows.filter(is_hot).groupBy(key).agg(F.max(struct(*order)).alias("hot_end"))
        )
        df = rows.join(broadcast(last_per_hot_key), key, "left")
        is_last = when(is_hot, struct(*order) == col("hot_end")).otherwise(is_last)
    return df.select(*rows.columns, (col(key).isNull() | is_last).alias("is_last"))


def with_row_number_and_lag(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    hot_keys: Sequence[str | None],
) -> DataFrame:
    """Add ``number``, the 1-based row number per key, and ``previous``, a struct of the previous row's
    ``carry`` columns. ``order`` must uniquely identify a row within its key."""
    if not hot_keys:
        return _number_rows_in_window(rows, [key], order, carry)
    is_hot = _is_hot_key(key, hot_keys)
    return _number_rows_in_window(
        rows.filter(~is_hot), [key], order, carry
    ).unionByName(_number_rows_across_slices(rows.filter(is_hot), key, order, carry))


def _number_rows_in_window(
    rows: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return rows.withColumns(
        {
            "number": row_number().over(window),
            "previous": lag(struct(*carry)).over(window),
        }
    )


def _number_rows_across_slices(
    rows: DataFrame, key: str, order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Number each key's rows within range partitions, then adjust row numbers and lag values across boundaries."""
    # Range boundaries come from random sampling, so materialise the result to keep both uses consistent.
    range_partitioned = rows.repartitionByRange(key, *order).withColumn(
        "slice", spark_partition_id()
    )
    sliced = materialise(range_partitioned, "slices")
    slice_window = Window.partitionBy(key).orderBy("slice")
    slice_boundaries = (
        sliced.groupBy(key, "slice")
        .agg(
            count("*").alias("rows"),
            max_by(struct(*carry), struct(*order)).alias("last_row"),
        )
        .select(
            key,
            "slice",
            (F.sum("rows").over(slice_window) - col("rows")).alias("rows_before"),
            lag("last_row").over(slice_window).alias("row_before"),
        )
    )
    return (
        _number_rows_in_window(sliced, [key, "slice"], order, carry)
        .join(slice_boundaries, [key, "slice"])
        .select(
            *rows.columns,
            (col("number") + col("rows_before")).cast("int").alias("number"),
            coalesce("previous", "row_before").alias("previous"),
        )
    )

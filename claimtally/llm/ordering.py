"""Global row indices and prefix sums that avoid moving the whole DataFrame to a single partition."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    split,
    when,
)

from claimtally.llm.frames import Store, unique_column_name, store

# monotonically_increasing_id() stores the row number within a partition in this many low bits, and the partition ID above.
_ROW_BITS = 33


def long_array(values: list[int]) -> Column:
    """Build a constant ``array<long>`` column, passed to Spark as a single literal regardless of length."""
    return (split(lit(",".join(map(str, values))), ",") if values else array()).cast(
        "array<long>"
    )


def binary_search_floor(sorted_values: list[int], value: Column) -> Column:
    """Binary search an ascending list for the index of the last entry less than or equal to ``value``."""
    strides = lit(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(long_array(sorted_values), index + stride) <= value, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)


def with_global_index(
    df: DataFrame, order: list[Column], output_col: str, keep: Store = store
) -> DataFrame:
    """Add a consecutive, zero-based row index in the given sort order.

    The rows are range partitioned, sorted and materialised; only the partition sizes are collected. Ties are split
    by input partition ID, so that a hot key is spread over many partitions.
    """
    origin_col = unique_column_name(df, "origin")
    partitioned = df.withColumn(origin_col, spark_partition_id()).repartitionByRange(
        *order, origin_col
    )
    ranked = keep(
        partitioned.sortWithinPartitions(*order)
        .drop(origin_col)
        .withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(ranked.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
        )
    )
    return ranked.withColumn(
        output_col,
        long_array(offsets)[partition_id] + col(output_col) % (1 << _ROW_BITS),
    )


def with_exclusive_prefix_sum(
    df: DataFrame, value_col: str, position_col: str, n_positions: int, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows, ordered by ``position_col``.

    Positions must be unique and less than ``n_positions``. Sums are computed within buckets and then across them,
    so no window holds more than about ``sqrt(n_positions)`` rows.
    """
    bucket_col = unique_column_name(df, "tile")
    offset_col = unique_column_name(df, "earlier")
    bucketed = df.withColumn(
        bucket_col, floor(col(position_col) / (math.isqrt(n_positions) + 1))
    )
    totals = bucketed.groupBy(bucket_col).agg(F.sum(value_col).alias(value_col))
    offsets = totals.select(
        bucket_col,
        (F.sum(value_col).over(Window.orderBy(bucket_col)) - col(value_col)).alias(
            offset_col
        ),
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy(bucket_col).orderBy(position_col)
    ) - col(value_col)
    return (
        bucketed.join(offsets, bucket_col)
        .withColumn(output_col, col(offset_col) + local_sum)
        .drop(bucket_col, offset_col)
    )

"""Deduplication for large tables with mostly unique keys.

By default, Spark partially aggregates each file split before the shuffle. That holds millions of keys in memory
while removing almost no rows, and each downstream task still receives millions. This module repartitions first,
with a partition count that scales with table size. Only hot keys are still pre-aggregated before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimtally.operators.skew import (
    estimate_size_bytes,
    find_hot_keys,
    aggregate_hot_keys,
)

TASK_BYTES_SETTING = "spark.claimtally.mergeTaskBytes"

# About 650,000 sales rows in compressed Parquet.
_DEFAULT_TASK_BYTES = 6_000_000

# Size estimates can be far too high for DataFrames that are not file-backed. The session's shuffle partition
# count may still exceed this cap.
_MAX_ESTIMATED_TASKS = 10_000


class Deduplicator:
    """Deduplicates a table by key. Table size and hot keys affect only the query plan, not the result."""

    def __init__(self, table: DataFrame, key: str):
        self._table = table
        self._key = key

    def merge(
        self, rows: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``aggregate_fn`` to rows derived from the table, repartitioning first if the table is large.

        ``aggregate_fn`` must aggregate within each key, preserve the columns, and be safe to reapply to its output.
        """
        if self._tasks is None:
            return aggregate_fn(rows)
        return aggregate_fn(
            aggregate_hot_keys(
                rows, self._key, aggregate_fn, self._hot_keys
            ).repartition(self._tasks, self._key)
        )

    def one_per_key(self, rows: DataFrame) -> DataFrame:
        """Return one arbitrary row per key, partitioned by the key."""
        return self.merge(rows, lambda df: df.dropDuplicates([self._key]))

    @cached_property
    def _tasks(self) -> int | None:
        """The shuffle partition count, or None if the table is small enough for Spark's default partitioning."""
        spark = self._table.sparkSession
        task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
        required = min(
            math.ceil(estimate_size_bytes(self._table) / task_bytes),
            _MAX_ESTIMATED_TASKS,
        )
        configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # With fewer partitions than configured, a join on the key would shuffle the deduplicated rows again.
        return (
            max(required, configured)
            if required > min(configured, spark.sparkContext.defaultParallelism)
            else None
        )

    @cached_property
    def _hot_keys(self) -> list[str | None]:
        return find_hot_keys(self._table, self._key)


class SortDeduplicator(Deduplicator):
    """Deduplicates by sorting, so each task buffers its rows only once.

    Hash aggregation buffers them twice, in the partial and final hash tables, and a join on the key still sorts them.
    """

    def one_per_key(self, rows: DataFrame) -> DataFrame:
        return self._first_of_each(rows, [self._key])

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Return the distinct rows."""
        return self._first_of_each(rows, rows.columns)

    def _first_of_each(self, rows: DataFrame, columns: list[str]) -> DataFrame:
        reduced = aggregate_hot_keys(
            rows, self._key, lambda df: df.dropDuplicates(columns), self._hot_keys
        )
        partitioned = (
            reduced.repartition(self._tasks, self._key)
            if self._tasks
            else reduced.repartition(self._key)
        )
        row_number = F.row_number().over(
            Window.partitionBy(*columns).orderBy(self._key)
        )
        return (
            partitioned.withColumn("copy_number", row_number)
            .filter(col("copy_number") == 1)
            .drop("copy_number")
        )

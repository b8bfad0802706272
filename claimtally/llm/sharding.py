"""Partition an ordered corpus into contiguous shards, minimising the size of the largest shard.

Identical texts form a group that is never split. A capacity is feasible if greedily packing the shards in order
fits every group. Binary search finds the smallest feasible capacity, and its greedy packing defines the shard
boundaries. Implemented entirely with DataFrame operations; only the boundaries are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    struct,
)

from claimtally.llm.frames import (
    Store,
    scratch,
    unique_column_name,
    text_digest,
    text_or_empty,
)
from claimtally.llm.ordering import (
    binary_search_floor,
    long_array,
    with_global_index,
    with_exclusive_prefix_sum,
)

# Caps the broadcast size: each pass broadcasts the boundaries found so far for every candidate capacity.
_MAX_CANDIDATE_BOUNDARIES = 1 << 20
_JOINS_PER_PLAN = 16


@dataclass(frozen=True)
class _Groups:
    """Each group's ``start`` and ``size`` in bytes and its ``first_row``, plus a sentinel row marking the end."""

    frame: DataFrame
    total: int
    largest: int

    def fill(self, capacities: range, n_shards: int, materialise: Store) -> DataFrame:
        """Greedily pack shards for each capacity. Return the boundaries (``cuts``) and end offset (``reached``)."""
        spark = self.frame.sparkSession
        low = capacities[0]
        high = capacities[-1]
        state = spark.range(low, high + 1, capacities.step, 1).toDF("capacity")
        state = state.withColumns({"reached": lit(0), "cuts": long_array([0])})
        end = col("start") + col("size")
        for shard in range(n_shards):
            # The first byte that overflows the shard lies in a known range, so groups outside it can be pruned.
            min_offset = min(shard * (low - self.largest + 1) + low, self.total)
            max_offset = min((shard + 1) * high, self.total)
            bin_width = (max_offset - min_offset) // len(capacities) + 1
            candidates = self.frame.filter(
                col("start").between(min_offset - self.largest, max_offset)
                & (end > min_offset)
            )
            span = greatest("start", lit(min_offset)), least(end - 1, lit(max_offset))
            binned = candidates.withColumn(
                "tile",
                explode(sequence(*(floor(offset / bin_width) for offset in span))),
            )

            limits = state.withColumn(
                "limit", least(col("reached") + col("capacity"), lit(self.total))
            )
            limits = limits.withColumn("tile", floor(col("limit") / bin_width))
            boundary_groups = binned.join(broadcast(limits), "tile").filter(
                col("limit").between(col("start"), end - 1)
            )
            boundaries = array_append("cuts", col("first_row"))
            state = boundary_groups.select(
                "capacity", col("start").alias("reached"), boundaries.alias("cuts")
            )
            if (shard + 1) % _JOINS_PER_PLAN == 0:
                state = materialise(state)
        return state


def _find_minimax_boundaries(
    groups: DataFrame, n_shards: int, probes: int, materialise: Store
) -> list[int]:
    """Return the index of each shard's first row under the smallest feasible capacity."""
    n_rows, total_size, max_group_size = groups.agg(
        F.sum("rows"), F.sum("size"), F.max("size")
    ).first()
    if not n_rows:
        return [0]
    group_offsets = with_exclusive_prefix_sum(
        groups, "size", "first_row", n_rows, "start"
    ).select("start", "size", "first_row")
    sentinel = groups.sparkSession.range(0, 1, 1, 1).select(
        lit(total_size), lit(1), lit(n_rows)
    )
    group_ranges = _Groups(
        materialise(group_offsets.union(sentinel)), total_size, max_group_size
    )

    avg_shard_size = -(-total_size // n_shards)
    low = max(avg_shard_size, max_group_size)
    high = avg_shard_size + max_group_size
    while True:
        step = -(-(high - low + 1) // probes)
        packings = group_ranges.fill(
            range(high, low - 1, -step)[::-1], n_shards, materialise
        )
        best = packings.filter(col("reached") == total_size).orderBy("capacity").first()
        if step == 1:
            return best.cuts[:n_shards]
        low = max(low, best.capacity - step + 1)
        high = best.capacity


def assign_shards(
    docs: DataFrame,
    n_shards: int = 8,
    *,
    order: Column | None = None,
    keep_text: bool = True,
    probes: int = 4096,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` (0-based) and ``slot`` (consecutive from 0 within the shard).

    Documents are sorted by ``order`` (default ``doc_id``, nulls first), except that duplicates of a text are placed
    with its first occurrence. Ties are broken by text digest. Null and empty texts form one group. Trailing shards
    stay empty if the smallest capacity does not need them, e.g. when one group exceeds the average shard size.

    With ``keep_text=False``, only the assignment is returned and no text is shuffled. Each pass over the groups
    evaluates ``probes`` capacities, so the default is equivalent to twelve binary search steps per pass.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    probes = max(2, min(probes, _MAX_CANDIDATE_BOUNDARIES // n_shards))
    digest_col, order_col, group_order_col, index_col = (
        unique_column_name(docs, name) for name in ("digest", "place", "lead", "row")
    )
    size = octet_length(text_or_empty()).cast("long") + 1
    df = docs.withColumns(
        {
            order_col: col("doc_id") if order is None else order,
            digest_col: text_digest(),
            "size": size,
        }
    )
    with scratch(docs.sparkSession) as materialise:
        df = df if keep_text else materialise(df.drop("text"))
        group_order = materialise(
            df.groupBy(digest_col).agg(F.min(struct(order_col)).alias(group_order_col))
        )
        df = with_global_index(
            df.join(group_order, digest_col),
            [col(group_order_col), col(digest_col), col(order_col)],
            index_col,
        )
        aggs = (
            F.min(index_col).alias("first_row"),
            count("*").alias("rows"),
            F.sum("size").alias("size"),
        )
        boundaries = _find_minimax_boundaries(
            materialise(df.groupBy(digest_col).agg(*aggs).drop(digest_col)),
            n_shards,
            probes,
            materialise,
        )
    sharded = df.withColumn("shard", binary_search_floor(boundaries, col(index_col)))
    return sharded.withColumn(
        "slot", col(index_col) - long_array(boundaries)[col("shard")]
    ).drop(digest_col, order_col, group_order_col, index_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new folder, partitioned by ``shard`` and sorted by ``slot``."""
    sharded.sort("shard", "slot").write.partitionBy("shard").parquet(path)

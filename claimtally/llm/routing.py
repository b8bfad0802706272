"""Multi-hop shuffle that routes block entries to shards, keeping them batched at any corpus size.

A block emits one row per destination. With millions of shards each row would hold a single entry, so entries are
shuffled in hops: first to a *span* (a range of adjacent shards), where they are rebatched, then to narrower spans.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

_MAX_DESTINATIONS = 16_384


def hop_spans(n_shards: int) -> list[int]:
    """Return the number of shards per destination for each hop. The last hop targets individual shards."""
    n_hops = max(math.ceil(math.log(n_shards, _MAX_DESTINATIONS)), 1)
    return [
        math.ceil(n_shards ** (1 / n_hops)) ** remaining_hops
        for remaining_hops in reversed(range(n_hops))
    ]


def group_by_relay(rows: DataFrame, span: int) -> GroupedData:
    """Group rows by destination, salted into ``span`` buckets so that each group is about the size of one shard."""
    return rows.withColumn("relay", pmod(xxhash64(*rows.columns), lit(span))).groupBy(
        "shard", "relay"
    )


def route_remaining_hops(
    rows: DataFrame, spans: list[int], partition_fn: Callable[[pa.Table, int], dict]
) -> DataFrame:
    """Route rows through every hop after the first. ``partition_fn`` assigns a group's entries to destination spans."""

    def make_router(span: int) -> Callable[[pa.Table], pa.Table]:
        def route_group(group: pa.Table) -> pa.Table:
            # Shuffle fetch order is nondeterministic, so sort to make a retried task produce identical output.
            return pa.table(
                partition_fn(
                    group.sort_by([(name, "ascending") for name in group.column_names]),
                    span,
                )
            )

        return route_group

    for current_span, next_span in pairwise(spans):
        rows = group_by_relay(rows, current_span).applyInArrow(
            make_router(next_span), rows.schema
        )
    return rows

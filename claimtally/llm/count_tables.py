"""Tables of integer counts with integer keys, hash-partitioned on the full key.

A corpus has about as many n-grams as words, and one Spark row per n-gram costs several times the text itself.
Instead, each task processes a *block* of entries in NumPy and emits one compressed row per shard. Keys are
pre-aggregated within each block before the shuffle, which prevents skew from hot keys.

Entries are lists of equal-length columns: key columns first, then value columns. All numbers are non-negative.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
)

from claimtally.llm.arrays import (
    assign_buckets,
    find_first_occurrences,
    hash_columns,
    counts_to_offsets,
    argsort_rows,
    run_starts,
    run_length_encode,
)
from claimtally.llm.frames import Store, store
from claimtally.llm.routing import route_remaining_hops, hop_spans, group_by_relay

Columns = list[np.ndarray]
BlockFunction = Callable[[pa.RecordBatch], Columns]

MAX_HISTOGRAM_COUNT = 16
_REQUEST_MARKER = -1
_MESSAGE_SCHEMA = "block long, shard long, entries binary"


def pack(columns: Columns, offsets: np.ndarray | None = None) -> pa.Array:
    """Serialise entries into one binary payload, or one per range if ``offsets`` is given.

    A payload holds each column's byte width, followed by the compressed byte planes (a column's first bytes, then
    its second bytes, and so on). With this layout, the high bytes of small numbers compress to almost nothing.
    """
    widths = bytes(
        (int(column.max(initial=1)).bit_length() + 7) // 8 for column in columns
    )
    byte_views = [
        np.ascontiguousarray(column).view(np.uint8).reshape(-1, column.itemsize)
        for column in columns
    ]
    planes = np.array(
        [
            column[:, byte]
            for column, width in zip(byte_views, widths)
            for byte in range(width)
        ]
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    bounds = pairwise([0, planes.shape[1]] if offsets is None else offsets.tolist())
    return pa.array(
        [widths + compress(planes[:, start:end].copy()) for start, end in bounds],
        pa.binary(),
    )


def _unpack_with_offsets(
    packed: pa.Array | pa.ChunkedArray, num_columns: int
) -> tuple[Columns, np.ndarray]:
    """Deserialise payloads in order, returning the concatenated entries and each payload's offset into them."""
    decompress = zstandard.ZstdDecompressor().decompress
    payloads = packed.to_pylist()
    widths = np.array(
        [list(payload[:num_columns]) for payload in payloads], np.int64
    ).reshape(-1, num_columns)
    buffers = [
        np.frombuffer(decompress(payload[num_columns:]), np.uint8)
        for payload in payloads
    ]
    offsets = counts_to_offsets(
        np.array([len(buffer) for buffer in buffers], np.int64) // widths.sum(axis=1)
    )
    columns = [
        np.zeros((offsets[-1], 4 if max_width <= 4 else 8), np.uint8)
        for max_width in widths.max(axis=0, initial=1)
    ]
    for buffer, payload_widths, (start, end) in zip(
        buffers, widths.tolist(), pairwise(offsets.tolist())
    ):
        planes = iter(buffer.reshape(sum(payload_widths), end - start))
        for column, width in zip(columns, payload_widths):
            for byte in range(width):
                column[start:end, byte] = next(planes)
    return [
        column.view(np.uint32 if column.shape[1] == 4 else np.int64).ravel()
        for column in columns
    ], offsets


def unpack(packed: pa.Array | pa.ChunkedArray, num_columns: int) -> Columns:
    """Deserialise payloads and concatenate their entries in order. Columns are 32-bit when the values fit."""
    return _unpack_with_offsets(packed, num_columns)[0]


def map_blocks(
    blocks: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each block. It receives a single-row batch and returns a dict of output columns."""

    def map_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                yield pa.record_batch(func(batch.slice(index, 1)))

    return blocks.mapInArrow(map_rows, schema)


def _deduplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first-occurrence indices of the distinct hashes, and the first-occurrence index for every row."""
    first_indices = find_first_occurrences(hashes)
    return np.flatnonzero(first_indices == np.arange(len(first_indices))), first_indices


def _sum_duplicate_entries(
    entries: Columns,
    key_width: int,
    unique_indices: np.ndarray,
    first_indices: np.ndarray,
) -> Columns:
    """Sum the values grouped by ``first_indices``, returning one entry for each of ``unique_indices``."""
    aggregated = [column.take(unique_indices) for column in entries[:key_width]]
    for column in entries[key_width:]:
        sums = np.zeros(len(first_indices), np.int64)
        np.add.at(sums, first_indices, column.astype(np.int64, copy=False))
        aggregated.append(sums.take(unique_indices))
    return aggregated


def _partition_keys(
    keys: Columns, num_shards: int, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate keys and assign them to partitions of ``span`` shards each.

    Return the ``_deduplicate_hashes`` results, with unique indices sorted by partition, plus their partition IDs.
    """
    hashes = hash_columns(keys)
    unique_indices, first_indices = _deduplicate_hashes(hashes)
    # Use the smallest dtype, since NumPy radix-sorts integers of up to 16 bits.
    partition_ids = (
        assign_buckets(hashes.take(unique_indices), num_shards) // span
    ).astype(np.min_scalar_type(num_shards // span))
    order = np.argsort(partition_ids, kind="stable")
    return unique_indices.take(order), first_indices, partition_ids.take(order)


def _partition_entries(
    entries: Columns, key_width: int, num_shards: int, span: int
) -> dict:
    unique_indices, first_indices, partition_ids = _partition_keys(
        entries[:key_width], num_shards, span
    )
    shard_ids, offsets = run_length_encode(partition_ids)
    return {
        "shard": shard_ids.astype(np.int64),
        "entries": pack(
            _sum_duplicate_entries(entries, key_width, unique_indices, first_indices),
            offsets,
        ),
    }


def _pack_shard(entries: Columns, key_width: int) -> pa.Array:
    """Sort entries by key for better compression, then pack them.

    The second key column is delta-encoded within each run of the first.
    """
    order = argsort_rows(entries[:key_width])
    entries = [column.take(order) for column in entries]
    if key_width > 1:
        entries[1][1:] -= entries[1][:-1] * ~run_starts(entries[0])[1:]
    return pack(entries)


def unpack_shard(
    packed: pa.Array | pa.ChunkedArray, key_width: int, value_width: int
) -> Columns:
    """Deserialise the entries of one table shard, reversing the delta encoding."""
    entries = unpack(packed, key_width + value_width)
    if key_width > 1:
        deltas = entries[1]
        starts = np.flatnonzero(run_starts(entries[0]))
        # Subtract the previous run's total to reset the cumulative sum. Unsigned wraparound cancels out in the sum.
        deltas[starts[1:]] -= np.add.reduceat(deltas, starts, dtype=deltas.dtype)[:-1]
        np.cumsum(deltas, dtype=deltas.dtype, out=deltas)
    return entries


@dataclass(frozen=True)
class CountTable:
    """A count table with one row per ``shard``. Decode the ``entries`` column with ``unpack_shard``."""

    frame: DataFrame
    shards: int
    key_width: int
    value_width: int

    def counts_of_counts(self) -> list[int]:
        """Return the number of keys whose first value is 0, 1, and so on up to ``MAX_HISTOGRAM_COUNT``."""
        totals = self.frame.agg(
            *(F.sum(col("tally")[count]) for count in range(MAX_HISTOGRAM_COUNT + 1))
        )
        return [total or 0 for total in totals.first()]


def sum_by_key(
    blocks: DataFrame,
    extract_entries: BlockFunction,
    widths: tuple[int, int],
    num_shards: int,
    materialise: Store,
    min_count: int = 0,
) -> CountTable:
    """Sum the entries of all blocks by key. ``widths`` gives the number of key columns and of value columns.

    Keys whose first value sums to less than ``min_count`` are included in the counts of counts but not stored.
    """
    key_width = widths[0]
    spans = hop_spans(num_shards)

    def partition_block(block: pa.RecordBatch) -> dict:
        return _partition_entries(
            extract_entries(block), key_width, num_shards, spans[0]
        )

    def repartition_entries(rows: pa.Table, span: int) -> dict:
        return _partition_entries(
            unpack(rows["entries"], sum(widths)), key_width, num_shards, span
        )

    def merge_shard(rows: pa.Table) -> pa.Table:
        entries = unpack(rows["entries"], sum(widths))
        entries = _sum_duplicate_entries(
            entries, key_width, *_deduplicate_hashes(hash_columns(entries[:key_width]))
        )
        counts = entries[key_width]
        histogram = np.bincount(
            np.minimum(counts, MAX_HISTOGRAM_COUNT + 1),
            minlength=MAX_HISTOGRAM_COUNT + 1,
        )
        is_frequent = counts >= min_count
        packed = _pack_shard([column[is_frequent] for column in entries], key_width)
        return pa.table(
            {"shard": rows["shard"][:1], "entries": packed, "tally": [histogram]}
        )

    partitioned_df = route_remaining_hops(
        map_blocks(blocks, partition_block, "shard long, entries binary"),
        spans,
        repartition_entries,
    )
    merged_df = partitioned_df.groupBy("shard").applyInArrow(
        merge_shard, "shard long, entries binary, tally array<long>"
    )
    return CountTable(materialise(merged_df), num_shards, *widths)


def _lookup_values(keys: Columns, tables: Sequence[Columns]) -> Iterator[np.ndarray]:
    """Yield each table's value columns for the given keys, with zeros for missing keys."""
    offsets = counts_to_offsets(np.array([len(entries[0]) for entries in tables]))
    first_indices = find_first_occurrences(
        np.concatenate(
            [hash_columns(entries[: len(keys)]) for entries in (*tables, keys)]
        )
    )
    *table_indices, lookup_indices = np.split(
        np.minimum(first_indices, offsets[-1], out=first_indices), offsets[1:]
    )
    for entries, indices in zip(tables, table_indices):
        for column in entries[len(keys) :]:
            values = np.zeros(offsets[-1] + 1, column.dtype)
            values[indices] = column
            yield values.take(lookup_indices)


def _serve_requests(
    requests: DataFrame, tables: Sequence[CountTable], num_replicas: int
) -> DataFrame:
    """Return a response for each lookup request that targets a single shard."""
    key_width = tables[0].key_width
    value_widths = [table.value_width for table in tables]

    def serve_shard(rows: pa.Table) -> pa.Table:
        request_rows, *table_rows = (
            rows.filter(rows["part"].to_numpy() == part)
            for part in range(_REQUEST_MARKER, len(value_widths))
        )
        keys, offsets = _unpack_with_offsets(request_rows["entries"], key_width)
        table_entries = [
            unpack_shard(part["entries"], key_width, width)
            for part, width in zip(table_rows, value_widths)
        ]
        values = list(_lookup_values(keys, table_entries))
        return request_rows.select(["block", "shard"]).append_column(
            "entries", pack(values, offsets)
        )

    combined_df = requests.withColumns(
        {"part": lit(_REQUEST_MARKER), "copy": pmod(F.hash("block"), lit(num_replicas))}
    )
    replica_id = explode(sequence(lit(0), lit(num_replicas - 1)))
    for part, table in enumerate(tables):
        replicated_df = table.frame.select(
            "shard", "entries", lit(part).alias("part"), replica_id.alias("copy")
        )
        combined_df = combined_df.unionByName(replicated_df, allowMissingColumns=True)
    return combined_df.groupBy("shard", "copy").applyInArrow(
        serve_shard, _MESSAGE_SCHEMA
    )


def _relay_requests(
    requests: DataFrame,
    tables: Sequence[CountTable],
    num_replicas: int,
    spans: list[int],
) -> DataFrame:
    """Return a response for each lookup request that targets a span of shards.

    Requests are grouped by relay, and each relay acts as a block in the next hop's lookup.
    """
    key_width = tables[0].key_width
    value_width = sum(table.value_width for table in tables)

    def extract_keys(relay: pa.RecordBatch) -> Columns:
        return unpack(relay["requests"].flatten().field("entries"), key_width)

    def build_responses(relay: pa.RecordBatch) -> dict:
        block, shard, entries = relay["requests"].flatten().flatten()
        keys, offsets = _unpack_with_offsets(entries, key_width)
        return {
            "block": block,
            "shard": shard,
            "entries": pack(
                decode_responses(keys, relay["answers"], value_width), offsets
            ),
        }

    relays_df = group_by_relay(requests, spans[0]).agg(
        collect_list(struct(*requests.columns)).alias("requests")
    )
    relays_df = store(
        relays_df.select(monotonically_increasing_id().alias("block"), "requests")
    )
    responses = lookup_keys(relays_df, extract_keys, tables, num_replicas, spans[1:])
    return map_blocks(
        relays_df.join(responses.hint("merge"), "block"),
        build_responses,
        _MESSAGE_SCHEMA,
    )


def lookup_keys(
    blocks: DataFrame,
    extract_keys: BlockFunction,
    tables: Sequence[CountTable],
    num_replicas: int = 1,
    spans: list[int] | None = None,
) -> DataFrame:
    """Look up the keys of each ``block``, returning an ``answers`` column to read with ``decode_responses``.

    All tables must have the same key columns and shard count. Each shard's requests are spread over
    ``num_replicas`` replicas, which helps when the blocks are much larger than the tables.
    """
    key_width = tables[0].key_width
    num_shards = tables[0].shards
    spans = spans or hop_spans(num_shards)

    def build_requests(block: pa.RecordBatch) -> dict:
        partitioned = _partition_entries(
            extract_keys(block), key_width, num_shards, spans[0]
        )
        return {
            "block": pa.repeat(block["block"][0], len(partitioned["shard"]))
        } | partitioned

    requests = map_blocks(blocks, build_requests, _MESSAGE_SCHEMA)
    responses = (
        _relay_requests(requests, tables, num_replicas, spans)
        if spans[0] > 1
        else _serve_requests(requests, tables, num_replicas)
    )
    sorted_entries = sort_array(collect_list(struct("shard", "entries"))).getField(
        "entries"
    )
    routing_cols = lit(num_shards).alias("shards"), lit(spans[0]).alias("span")
    return responses.groupBy("block").agg(
        struct(sorted_entries.alias("entries"), *routing_cols).alias("answers")
    )


def decode_responses(keys: Columns, responses: pa.Array, value_width: int) -> Columns:
    """Decode a block's lookup responses into value columns aligned with ``keys``. Missing keys get zeros."""
    entries, num_shards, span = responses.flatten()
    requested_indices, first_indices, _ = _partition_keys(
        keys, num_shards[0].as_py(), span[0].as_py()
    )
    response_positions = np.empty(len(first_indices), np.int64)
    response_positions[requested_indices] = np.arange(len(requested_indices))
    value_indices = response_positions.take(first_indices)
    return [
        column.take(value_indices) for column in unpack(entries.flatten(), value_width)
    ]

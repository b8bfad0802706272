"""An exact Jaccard self-join on word shingles, using parity sketches and the pigeonhole principle.

Each shingle flips the sketch bit selected by its hash. Shared shingles flip the same bits in both sketches, so the
Hamming distance is at most the size of the symmetric difference, which the similarity threshold bounds.

Texts are grouped into bands by size. Each band's sketches are split into more segments than a matching pair can
differ in, so matching texts must agree on at least one segment. For this join, a sketch has one bit per possible hash,
and a segment is identified by the XOR of its hashes. Candidate pairs are filtered by the Hamming distance of the same
sketches folded to a few bits per shingle (see ``parity``), then verified against their shingle sets.

With prefix filtering, a text that may differ in d segments only needs to index d + 1, provided all texts use the same
ordering. The rarest segments come first, so passages shared by many documents do not create large buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    shiftright,
)

from claimtally.llm.arrays import (
    to_binary_array,
    assign_buckets,
    get_binary_buffers,
    hash_columns,
    to_list_array,
    counts_to_offsets,
    offsets_to_row_indices,
    places,
    run_starts,
    run_length_encode,
    sort_hashes,
)
from claimtally.llm.frames import (
    Store,
    get_block_bytes,
    choose_shard_count,
    prepare_for_skew_join,
)
from claimtally.llm.linking import BucketSearch, Corpus, SketchFunction
from claimtally.llm.routing import route_remaining_hops, hop_spans
from claimtally.llm.text import iter_text_chunks, shingle_sets

# Extra segments give the prefix filter more to choose from and reduce shingle collisions in short texts.
_SEGMENTS_PER_DIFFERENCE = 1.5
_FEWEST_SEGMENTS = 256
_BAND_BITS = 6
_BYTES_PER_SHINGLE = 6


def _compute_segment_keys(
    shingles: np.ndarray, offsets: np.ndarray, ratio: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and key of each non-empty segment. The low bits of a key hold its band number.

    Band b covers set sizes with bit length b. A pair is compared in the band of its larger set, so a text has a
    sketch in its own band and in every higher band that could contain a match.
    """
    numerator, denominator = ratio
    sizes = np.diff(offsets)
    base_band = np.frexp(sizes)[1].astype(np.int64)
    text_offsets = counts_to_offsets(
        (np.frexp(sizes * denominator // numerator)[1] - base_band + 1) * (sizes > 0)
    )
    text_idx = offsets_to_row_indices(text_offsets)
    band = base_band[text_idx] + places(text_offsets)
    max_difference = (
        2.0 ** (band + 1) * (denominator - numerator) / (denominator + numerator)
    )
    n_segments = np.maximum(
        np.ceil(_SEGMENTS_PER_DIFFERENCE * max_difference), _FEWEST_SEGMENTS
    )

    sketch_offsets = counts_to_offsets(sizes[text_idx])
    sketch_idx = offsets_to_row_indices(sketch_offsets)
    hashes = shingles[
        np.arange(len(sketch_idx))
        + (offsets[text_idx] - sketch_offsets[:-1])[sketch_idx]
    ]
    segment_idx = assign_buckets(hashes, n_segments.astype(np.uint64)[sketch_idx])
    starts = np.flatnonzero(run_starts(segment_idx) | run_starts(sketch_idx))
    keys = (
        hash_columns([np.bitwise_xor.reduceat(hashes, starts), segment_idx[starts]])
        << _BAND_BITS
    )
    return text_idx[sketch_idx[starts]], keys | band.view(np.uint64)[sketch_idx[starts]]


def _count_nonempty_segments(
    shingles: np.ndarray, offsets: np.ndarray, ratio: tuple[int, int]
) -> pa.Array:
    """Count the non-empty segments in each sketch of each text, packed with the band number in the low bits."""
    text_idx, keys = _compute_segment_keys(shingles, offsets, ratio)
    sketches, run_offsets = run_length_encode(
        text_idx << _BAND_BITS | keys.view(np.int64) & (1 << _BAND_BITS) - 1
    )
    text_idx, band = np.divmod(sketches, 1 << _BAND_BITS)
    return to_list_array(
        np.diff(run_offsets) << _BAND_BITS | band,
        np.searchsorted(text_idx, np.arange(len(offsets))),
    )


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated keys, and all but one occurrence of each."""
    order, sorted_keys = sort_hashes(keys.view(np.uint64))
    repeat_idx = np.flatnonzero(~run_starts(sorted_keys))
    is_duplicate, is_redundant = np.zeros((2, len(keys)), bool)
    is_redundant[order[repeat_idx]] = is_duplicate[order[repeat_idx]] = is_duplicate[
        order[repeat_idx - 1]
    ] = True
    return is_duplicate, is_redundant


def _partition_segments(
    keys: np.ndarray, nodes: np.ndarray, n_shards: int, span: int
) -> dict:
    """Pack segments into one row per span of shards, flagging known duplicate keys by bitwise-inverting the node.

    To avoid skew, only one occurrence of each key is sent to that key's shard. The rest are already known to be
    duplicates and are batched under a negative shard id.
    """
    is_duplicate, is_redundant = _find_duplicate_keys(keys)
    shard_ids = np.where(
        is_redundant, n_shards, assign_buckets(keys.view(np.uint64), n_shards) // span
    )
    order = np.argsort(shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable")
    shard_ids, offsets = run_length_encode(shard_ids[order])
    shard_ids[shard_ids == n_shards] = ~nodes.max(initial=0)
    flagged_nodes = np.where(is_duplicate, np.minimum(nodes, ~nodes), nodes)[order]
    return {
        "shard": shard_ids,
        "keys": to_binary_array(keys[order], offsets),
        "nodes": to_binary_array(flagged_nodes, offsets),
    }


def _unpack_segments(rows: pa.Table) -> list[np.ndarray]:
    return [
        get_binary_buffers(rows[name])[0].view(np.int64) for name in ("keys", "nodes")
    ]


def _filter_shared_segments(rows: pa.Table) -> pa.Table:
    keys, nodes = _unpack_segments(rows)
    is_duplicate = _find_duplicate_keys(keys)[0] | (nodes < 0)
    return pa.table(
        {"key": keys[is_duplicate], "node": np.maximum(nodes, ~nodes)[is_duplicate]}
    )


@dataclass(frozen=True)
class ParityJoin(BucketSearch):
    """An exact join that finds every match, with no bucket size cap or approximation. See ``groups`` and ``pairs``."""

    def summariser(self) -> SketchFunction:
        return partial(_count_nonempty_segments, ratio=self.ratio)

    def postings(self, corpus: Corpus, keep: Store) -> DataFrame:
        numerator, denominator = self.ratio
        max_misses = floor(col("size") * (denominator - numerator) / numerator)
        sketches = corpus.texts.select(
            "node", "size", explode("summary").alias("sketch")
        )
        sketches = sketches.withColumns(
            {
                "band": col("sketch") % (1 << _BAND_BITS),
                "filled": shiftright("sketch", _BAND_BITS),
            }
        )
        shared = keep(self._shared_segments(corpus))
        shared = shared.join(
            prepare_for_skew_join(shared.groupBy("key").count()), "key"
        )
        shared = shared.withColumn("band", pmod("key", 1 << _BAND_BITS))
        frequency_window = Window.partitionBy("node", "band").orderBy(
            desc("count"), "key"
        )
        ranked = shared.withColumn(
            "commoner", row_number().over(frequency_window)
        ).join(sketches, ["node", "band"])
        candidates = ranked.select(
            "key", "node", "size", (col("filled") - col("commoner")).alias("misses")
        )
        # In rare cases, two very short texts agree only on empty segments. Use the band alone as their join key.
        sparse_postings = sketches.filter(col("filled") <= max_misses).select(
            "band", "node", "size", lit(0)
        )
        return keep(
            candidates.filter(col("misses") <= max_misses).union(sparse_postings)
        )

    def _shared_segments(self, corpus: Corpus) -> DataFrame:
        """Return the ``key`` and ``node`` of segments shared by multiple texts.

        The many unique segments are never expanded into rows.
        """
        n_shingles = corpus.texts.agg(F.sum("size")).first()[0] or 0
        width = self.width
        ratio = self.ratio
        block_bytes = get_block_bytes(corpus.docs.sparkSession)
        n_shards = choose_shard_count(
            corpus.docs.sparkSession, n_shingles, block_bytes // _BYTES_PER_SHINGLE
        )
        spans = hop_spans(n_shards)

        def partition_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                batch[rows]
                for batch in batches
                for rows in iter_text_chunks(batch["text"], block_bytes)
            ):
                segments = []
                for chunk in (block[rows] for rows in iter_text_chunks(block["text"])):
                    text_idx, keys = _compute_segment_keys(
                        *shingle_sets(chunk["text"], width), ratio
                    )
                    segments.append((keys, chunk["node"].to_numpy()[text_idx]))
                yield pa.record_batch(
                    _partition_segments(
                        *map(np.concatenate, zip(*segments)), n_shards, spans[0]
                    )
                )

        def repartition_segments(rows: pa.Table, span: int) -> dict:
            if rows["shard"][0].as_py() < 0:
                return {name: rows[name] for name in ("shard", "keys", "nodes")}
            return _partition_segments(*_unpack_segments(rows), n_shards, span)

        partitioned = corpus.spelled_out(corpus.texts).mapInArrow(
            partition_batches, "shard long, keys binary, nodes binary"
        )
        return (
            route_remaining_hops(partitioned, spans, repartition_segments)
            .groupBy("shard")
            .applyInArrow(_filter_shared_segments, "key long, node long")
        )

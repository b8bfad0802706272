"""Tests for shard assignment against the optimum computed by dynamic programming."""

import zlib
from collections import Counter
from functools import cache

import pytest
from pyspark.sql.functions import col

from claimtally.llm.queries import balanced_shards
from claimtally.llm.sharding import assign_shards, write_shards
from tests.helpers import rows, sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, sort_rows, random_text, read_rows


def smallest_capacity(sizes: list[int], n_shards: int) -> int:
    @cache
    def solve(start: int, shards_left: int) -> int:
        if shards_left == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), solve(end, shards_left - 1))
            for end in range(start, len(sizes) + 1)
        )

    return solve(0, n_shards)


def assert_optimal(sharded_df, docs: list[tuple], n_shards: int) -> None:
    assignments = sorted_rows(sharded_df, "shard", "slot", "doc_id", "text", "size")
    assert sort_rows(row[2:4] for row in assignments) == sort_rows(docs)
    group_sizes = Counter()
    shard_sizes = Counter()
    text_shard_pairs = set()
    for shard, _, _, text, size in assignments:
        assert size == len((text or "").encode()) + 1 and 0 <= shard < n_shards
        group_sizes[text or ""] += size
        shard_sizes[shard] += size
        text_shard_pairs.add((text or "", shard))
    assert len(text_shard_pairs) == len(group_sizes)
    row_counts = Counter(row[0] for row in assignments)
    assert [row[1] for row in assignments] == [
        slot for count in row_counts.values() for slot in range(count)
    ]
    assert max(shard_sizes.values()) == smallest_capacity(
        list(group_sizes.values()), n_shards
    )


@pytest.mark.parametrize("shards, probes", [(8, 4096), (2, 2), (18, 4096)])
def test_minimizes_max_shard_size(spark, rng, as_if_huge, shards, probes):
    texts = [random_text(rng, rng.randint(1, 12)) for _ in range(60)]
    docs = [*enumerate(rng.choices(texts, k=100)), *EDGE_CASE_ROWS]
    conflicting_columns_df = corpus(
        spark, docs, "size", "shard", "slot", "_row", "rows"
    )
    assert_optimal(
        assign_shards(conflicting_columns_df, shards, probes=probes), docs, shards
    )


def test_does_not_split_large_duplicate_group_or_long_text(spark, rng):
    docs = [
        (i, "copy " * 2000 if i % 3 == 1 else random_text(rng, 500)) for i in range(90)
    ] + [(99, "é" * 200_000)]
    assert_optimal(assign_shards(corpus(spark, docs), 3), docs, 3)


def test_groups_duplicates_at_first_occurrence_and_preserves_order_on_write(
    spark, tmp_path
):
    docs_df = corpus(spark, [(1, "b"), (2, "c"), (3, "a"), (4, "b")])
    write_shards(
        assign_shards(docs_df, 2, order=-col("doc_id")), str(tmp_path / "shards")
    )
    written = [
        rows(spark.read.parquet(f"{tmp_path}/shards/shard={shard}"), "doc_id")
        for shard in (0, 1)
    ]
    assert written == [[(4,), (1,)], [(3,), (2,)]]


def test_splits_full_corpus_into_eight_balanced_shards(spark, medium):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_rows(medium, "documents", "doc_id", "text")
    }
    shard_sizes = Counter()
    for row in balanced_shards(spark, medium).collect():
        text = texts.pop(row.doc_id)
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text) + 1,
            zlib.crc32(text),
            "bytes",
            None,
        )
        shard_sizes[row.shard] += row.size
    assert (
        not texts
        and sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) < 1.03 * shard_sizes.total() / 8
    )

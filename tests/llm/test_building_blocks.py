"""Tests for tokenization, integer packing, ordering and connected components against Python references."""

from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, input_file_name, lit

from claimtally.llm import arrays
from claimtally.llm.components import find_connected_components
from claimtally.llm.count_tables import (
    decode_responses,
    lookup_keys,
    pack,
    sum_by_key,
    unpack,
    unpack_shard,
)
from claimtally.llm.frames import scratch, store
from claimtally.llm.ordering import (
    binary_search_floor,
    with_global_index,
    with_exclusive_prefix_sum,
)
from claimtally.llm.text import Words, iter_text_chunks, shingle_sets
from tests.helpers import frame, rows, sorted_rows
from tests.helpers import settings as spark_settings
from tests.llm.corpora import shingles, words

TEXTS = st.lists(
    st.none() | st.text("abAB \n\té\x00", max_size=60) | st.text(max_size=30),
    min_size=1,
    max_size=6,
)
fast_settings = settings(max_examples=150, deadline=None, database=None)


@fast_settings
@given(TEXTS)
def test_word_hashes_match_iff_words_match(texts):
    actual = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [words(text) for text in texts]
    flat_words = [word.encode() for doc_words in expected for word in doc_words]
    assert np.diff(actual.offsets).tolist() == [
        len(doc_words) for doc_words in expected
    ]
    assert actual.spelled(np.arange(len(flat_words))).to_pylist() == flat_words
    assert (
        len(set(zip(flat_words, actual.hashes())))
        == len(set(flat_words))
        == len(set(actual.hashes()))
    )


@fast_settings
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_and_overlaps_match_reference(texts, width):
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), width)
    actual = np.split(hashes, offsets[1:-1])
    expected = [shingles(text, width) for text in texts]
    assert list(map(len, actual)) == list(map(len, expected))
    assert [len(set(actual[0]) & set(other)) for other in actual] == [
        len(expected[0] & other) for other in expected
    ]


def test_oversized_text_gets_its_own_chunk():
    texts = pa.array(["a", None, "b" * 500, "c"])
    assert [(chunk.start, chunk.stop) for chunk in iter_text_chunks(texts, 100)] == [
        (0, 2),
        (2, 3),
        (3, 4),
    ]


def test_pack_round_trips_integers_of_any_bit_width():
    generator = np.random.default_rng(0)
    entries = generator.integers(0, 2**63, (3, 40_000)) >> generator.integers(
        0, 64, (3, 40_000)
    )
    packed = pack(entries, np.array([0, 1, 700, 40_000]))
    assert np.array_equal(unpack(packed, 3), entries) and np.array_equal(
        unpack(packed[1:2], 3), entries[:, 1:700]
    )
    assert np.shape(unpack(pack(entries[:, :0]), 3)) == (3, 0)


@pytest.mark.parametrize("length", [0, 1, 255, 256, 20_000])
@pytest.mark.parametrize("bits", [(0,), (63,), (3, 0, 5), (2, 63, 2), (25, 25, 25, 25)])
def test_argsort_rows_matches_lexsort(length, bits):
    generator = np.random.default_rng(0)
    columns = [
        generator.choice(generator.integers(0, 2**width, 9), length) for width in bits
    ]
    assert np.array_equal(arrays.argsort_rows(columns), np.lexsort(columns[::-1]))


@pytest.mark.parametrize("length", [0, 1, 255, 256, 70_000])
@pytest.mark.parametrize("shift", [0, 40])
def test_duplicate_hashes_map_to_first_occurrence(length, shift):
    hashes = (
        arrays.mix(np.random.default_rng(0).integers(0, length + 1, length, np.uint64))
        << shift
    )
    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    assert np.array_equal(arrays.find_first_occurrences(hashes), first_indices[inverse])


@pytest.mark.parametrize("least", [0, 2**32 - 2**22, 2**62])
def test_count_table_delta_encodes_keys_and_supports_lookups(spark, least):
    second_keys = (
        least
        + np.cumsum(
            np.random.default_rng(0).choice([1, 100], (3, 20_000)), axis=1
        ).ravel()
    )
    entries = [np.repeat([1, 2, 3], 20_000), second_keys, np.full(60_000, 2)]
    query_keys = [np.array([3, 1, 4, 3]), second_keys[[-1, 0, 0, -1]]]
    blocks_df = spark.range(2).toDF("block")
    table = sum_by_key(
        blocks_df,
        lambda _: [entries[0][::-1], second_keys[::-1], entries[2] // 2],
        (2, 1),
        1,
        store,
    )
    stored = table.frame.toArrow()["entries"]
    assert stored.nbytes < pack(entries).nbytes / 2
    assert np.array_equal(unpack_shard(stored, 2, 1), entries)
    responses = (
        lookup_keys(blocks_df, lambda _: query_keys, [table])
        .toArrow()["answers"]
        .combine_chunks()
    )
    assert decode_responses(query_keys, responses[:1], 1)[0].tolist() == [2, 2, 0, 2]


def test_global_index_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(0, 3000, 1, 6).select(
        greatest("id", lit(2000)).alias("value")
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed_df = with_global_index(skewed_df, [col("value")], "position")
    assert sorted_rows(indexed_df, "position", "value") == [
        (i, max(i, 2000)) for i in range(3000)
    ]
    assert (
        indexed_df.filter("value = 2000").select(input_file_name()).distinct().count()
        > 2
    )


def test_exclusive_prefix_sum_carries_across_buckets(spark):
    sizes_df = spark.range(0, 300, 3).withColumn("size", col("id") % 7)
    expected = accumulate((i % 7 for i in range(0, 297, 3)), initial=0)
    prefix_sums_df = with_exclusive_prefix_sum(sizes_df, "size", "id", 300, "before")
    assert sorted_rows(prefix_sums_df, "id", "before") == list(
        zip(range(0, 300, 3), expected)
    )


def test_binary_search_floor_finds_last_entry_at_or_below_value(spark):
    result_df = spark.range(7).select(binary_search_floor([0, 2, 2, 5], col("id")))
    assert [index for (index,) in rows(result_df)] == [0, 0, 2, 2, 2, 3, 3]


def test_connected_components_map_path_and_star_graphs_to_min_node(spark, rng):
    path = rng.sample(range(100, 164), 64)
    edges = [
        *zip(path, path[1:]),
        *((50, leaf) for leaf in range(1, 90)),
        (7, 7),
        (200, 200),
    ]
    expected = [(node, 1) for node in range(2, 90)] + [
        (node, 100) for node in range(101, 164)
    ]
    assert (
        sorted_rows(
            find_connected_components(frame(spark, "a long, b long", edges), store)
        )
        == expected
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch(spark) as materialize:
        file = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert file.exists()
    assert not file.parent.exists()

"""Tests for multi-pattern matching and contamination detection against a brute-force search."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimtally.llm import decontamination
from claimtally.llm.decontamination import find_contamination
from claimtally.llm.frames import store
from claimtally.llm.text import Words
from claimtally.llm.wu_manber import PatternMatcher
from tests.helpers import frame, rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    apply_random_edits,
    lower,
    random_text,
)

COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def phrase_lists(min_length: int, max_length: int):
    return st.lists(
        st.text("ab", min_size=min_length, max_size=max_length), min_size=1, max_size=5
    )


def brute_force_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ngram_index = {}
    for item_id, item in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(item) - 12, bool(item))):
            ngram_index.setdefault(item[i : i + 13], set()).add(item_id)
    result = []
    for doc_id, doc in ((doc_id, tokenize(text)) for doc_id, text in docs):
        spans = [
            (i, i + size)
            for size in set(map(len, ngram_index))
            for i in range(len(doc) - size + 1)
        ]
        spans = [(start, end) for start, end in spans if doc[start:end] in ngram_index]
        hits = {position for span in spans for position in range(*span)}
        item_ids = {
            str(item)
            for start, end in spans
            for item in ngram_index[doc[start:end]]
            if item is not None
        }
        result.append(
            (
                doc_id,
                len(doc),
                len(hits),
                sorted(item_ids),
                bool(hits) and 20 * len(hits) >= len(doc),
            )
        )
    return result


@settings(max_examples=200, deadline=None, database=None)
@given(phrase_lists(1, 14), phrase_lists(0, 250))
def test_matcher_finds_all_occurrences_with_two_word_vocabulary(patterns, texts):
    texts = [*texts, "a" * 90 + "".join(patterns)]
    pattern_words, words = (
        Words.of(pa.array([" ".join(text) for text in batch]))
        for batch in (patterns, texts)
    )
    matcher = PatternMatcher(
        pattern_words, pattern_words.offsets[:-1], np.diff(pattern_words.offsets)
    )
    expected = [
        (offset + position, pattern_id)
        for offset, text in zip(words.offsets, texts)
        for position in range(len(text))
        for pattern_id, pattern in enumerate(patterns)
        if text.startswith(pattern, position)
    ]
    assert sorted(zip(*matcher.occurrences(words))) == expected


@pytest.mark.parametrize("max_bytes", [1 << 20, 700])
def test_hits_match_brute_force_regardless_of_benchmark_chunk_size(
    spark, rng, as_if_huge, max_bytes
):
    items = list(
        enumerate(
            random_text(rng, size) for size in (1, 2, 3, 7, 12, 13, 14, 30, 40, 25, 20)
        )
    )
    items += [
        (11, None),
        (12, "?!"),
        (None, random_text(rng, 15)),
        (100, items[7][1]),
        (7, random_text(rng, 14)),
    ]
    passages = [
        apply_random_edits(rng, text, edits).title().replace(" ", ", ")
        for _, text in items
        if text
        for edits in (0, 1, 2)
    ]
    docs = [
        (i, " ".join([random_text(rng, rng.randint(0, 300)), *rng.sample(passages, 2)]))
        for i in range(90)
    ]
    docs += [*EDGE_CASE_ROWS, (90, f"{random_text(rng, 60_000)} {items[8][1]}")]
    benchmark_df = frame(spark, "item_id long, text string", items)
    result_df = find_contamination(
        corpus(spark, docs, "n_hit", "item_ids", "hit_spans"),
        benchmark_df,
        max_bytes=max_bytes,
    )
    assert sorted(rows(result_df, *COLUMNS), key=repr) == sorted(
        brute_force_contamination(docs, items), key=repr
    )


@pytest.mark.parametrize("arrow_can_open", [True, False])
def test_scans_corpus_once_when_tasks_can_read_benchmark_chunks(
    spark, rng, monkeypatch, arrow_can_open
):
    items = [(i, random_text(rng, 30)) for i in range(6)]
    docs = [
        (i, f"{text} {random_text(rng, 20)} {items[i - 1][1]}") for i, text in items
    ]
    stored_df = store(corpus(spark, docs))
    benchmark_df = frame(spark, "item_id long, text string", items)
    if arrow_can_open:
        monkeypatch.setattr(
            type(benchmark_df),
            "toLocalIterator",
            lambda _: pytest.fail("The benchmark was collected."),
        )
    else:
        monkeypatch.setattr(decontamination, "_arrow_can_open", lambda _: False)
    result_df = find_contamination(stored_df, benchmark_df, max_bytes=300)
    assert (
        set(result_df.inputFiles()) == set(stored_df.inputFiles())
    ) == arrow_can_open
    assert sorted(rows(result_df, *COLUMNS)) == brute_force_contamination(docs, items)


def test_empty_benchmark_produces_no_hits(spark):
    result_df = find_contamination(
        corpus(spark, [(1, "big cat")]), frame(spark, "item_id long, text string", [])
    )
    assert rows(result_df, *COLUMNS) == [(1, 2, 0, [], False)]


def test_flags_five_percent_overlap_without_matching_across_documents(spark):
    docs = [(1, "x " * 38 + "Big cat"), (2, "big-cat" + " x" * 38 + " big"), (3, "cat")]
    benchmark_df = frame(spark, "item_id long, text string", [(5, "big cat")])
    result_df = find_contamination(corpus(spark, docs).coalesce(1), benchmark_df)
    assert rows(result_df, "hit_spans", "contaminated") == [
        ([(38, 40)], True),
        ([(0, 2)], False),
        ([], False),
    ]

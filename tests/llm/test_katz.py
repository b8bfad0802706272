"""Tests for the partitioned Katz backoff model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from claimtally.llm.frames import BLOCK_BYTES_SETTING
from claimtally.llm.katz import fit_katz_model, compute_good_turing_discounts
from claimtally.llm.queries import language_model_scores
from tests.helpers import settings, sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, sort_rows, read_rows, words

END, UNKNOWN = " end", " unknown"


class ReferenceKatzModel:
    def __init__(self, texts, order: int = 3, min_count: int = 1):
        self.order = order
        self.counts = Counter(
            ngram[i:]
            for text in texts
            for ngram in self.grams(text)
            for i in range(len(ngram) + 1)
        )
        self.known = {ngram[0] for ngram in self.counts if len(ngram) == 1}
        count_of_counts = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )
        discounts = [
            compute_good_turing_discounts(
                [count_of_counts[n, count] for count in range(7)], 5
            )
            / 10_000
            for n in range(order + 1)
        ]
        self.followers = defaultdict(dict)
        for ngram, count in self.counts.items():
            if ngram and (len(ngram) < 3 or count >= min_count):
                self.followers[ngram[:-1]][ngram[-1]] = (
                    count - discounts[len(ngram)][min(count, 6)]
                )
        self.total, self.backoff = cache(self.total), cache(self.backoff)

    def grams(self, text) -> list[tuple]:
        tokens = (END, *words(text), END)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def total(self, history: tuple) -> int:
        return self.counts[history] + (
            sum(self.followers[history].values()) == self.counts[history]
        )

    def backoff(self, history: tuple) -> float:
        leftover_mass = 1 - sum(self.followers[history].values()) / self.total(history)
        return leftover_mass / (
            1
            - sum(
                self.probability(history[1:], word)
                for word in self.followers[history]
                if history
            )
        )

    def probability(self, history: tuple, word: str) -> float:
        if word in self.followers[history]:
            return self.followers[history][word] / self.total(history)
        return self.backoff(history) * (
            self.probability(history[1:], word) if history else 1
        )

    def scores(self, text) -> tuple:
        ngrams = self.grams(text)
        smoothed_total = self.counts[()] + 0.5 * (len(self.known) + 1)
        base_score = sum(
            math.log10((self.counts[ngram[-1:]] + 0.5) / smoothed_total)
            for ngram in ngrams
        )
        score = sum(
            math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        return (
            len(ngrams),
            sum(ngram[-1] in self.known for ngram in ngrams),
            base_score,
            score,
        )


def random_pareto_text(rng, n_words: int) -> str:
    return " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(n_words))


def assert_scores(scored_df, reference: ReferenceKatzModel, docs: list[tuple]) -> None:
    actual = sorted_rows(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    expected = sort_rows((doc_id, *reference.scores(text)) for doc_id, text in docs)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=1e-9, atol=1e-9
    )


def test_total_discount_equals_singleton_count():
    count_of_counts = [0, 1000, 300, 140, 80, 50, 35]
    discounts = compute_good_turing_discounts(count_of_counts, 5) / 10_000
    assert discounts[1] == pytest.approx(1 - (0.6 - 0.21) / (1 - 0.21), abs=1e-4)
    assert discounts @ count_of_counts == pytest.approx(1000, abs=0.1)
    assert compute_good_turing_discounts([0, 3, 9, 0, 0, 0, 0], 5).tolist() == [
        0,
        5000,
        5000,
        5000,
        5000,
        5000,
        0,
    ]


@pytest.mark.parametrize("order, min_count", [(1, 1), (4, 1)])
def test_scores_match_normalized_reference_model(
    spark, rng, as_if_huge, order, min_count
):
    train_docs = [
        *((i, random_pareto_text(rng, rng.randint(0, 40))) for i in range(100)),
        *[(100, "always the same")] * 9,
    ]
    train_docs += EDGE_CASE_ROWS[:8]
    docs = [
        *train_docs,
        *EDGE_CASE_ROWS[8:],
        (101, "always new"),
        (102, random_pareto_text(rng, 100_000)),
    ]
    reference = ReferenceKatzModel([text for _, text in train_docs], order, min_count)
    for history in [
        (),
        (END,),
        ("w1",),
        ("always",),
        (END, "w1"),
        ("w1", "w2", "w1"),
        (UNKNOWN, "w1"),
    ]:
        total = sum(
            reference.probability(history[: order - 1], word)
            for word in reference.known | {UNKNOWN}
        )
        assert total == pytest.approx(1, abs=1e-12)
    with settings(spark, {BLOCK_BYTES_SETTING: "12000"}):
        model = fit_katz_model(
            corpus(spark, train_docs, "block"), order=order, min_count=min_count
        )
        assert_scores(
            model.score(corpus(spark, docs, "score", "tokens")), reference, docs
        )


def test_singleton_trigram_scores_higher_than_unseen_trigram_with_same_bigrams(spark):
    train_docs = [(1, "a b c"), (2, "d b e")]
    docs = [(1, "a b c"), (3, "a b e")]
    scored_df = fit_katz_model(corpus(spark, train_docs)).score(corpus(spark, docs))
    (_, seen_score), (_, unseen_score) = sorted_rows(scored_df, "doc_id", "score")
    assert seen_score > unseen_score
    assert_scores(scored_df, ReferenceKatzModel([text for _, text in train_docs]), docs)


def test_scores_full_corpus_with_model_fit_on_training_split(spark, small):
    docs = read_rows(small, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in docs if doc_id not in held_out_ids]
    )
    scored_df = language_model_scores(spark, small)
    assert_scores(scored_df, reference, docs)
    held_out_rows = scored_df.filter("held_out").collect()
    assert {(row.doc_id, row.train_tokens) for row in held_out_rows} == {
        (doc_id, reference.counts[()]) for doc_id in held_out_ids
    }
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )

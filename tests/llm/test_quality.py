"""Tests for CRF marginals against brute-force enumeration, and for the quality classifier on held-out documents."""

import zlib
from itertools import product

import numpy as np
import pytest

from claimtally.llm import tables
from claimtally.llm.crf import marginals
from claimtally.llm.quality import fit_quality_model
from claimtally.llm.queries import quality_scores
from tests.helpers import frame, rows, sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, read_rows, write_corpus


@pytest.fixture(scope="module")
def model(spark, medium):
    return fit_quality_model(
        tables.documents(spark, medium), tables.labels(spark, medium)
    )


@pytest.mark.parametrize("coupling", [-1.5, 0.0, 2.0, 11.0])
def test_marginals_match_brute_force_enumeration(coupling):
    offsets = np.array([0, 1, 3, 12, 17])
    log_odds = np.random.default_rng(1).normal(0, 4, 17)
    expected = []
    for chain in np.split(log_odds, offsets[1:-1]):
        label_sequences = np.array(list(product([0, 1], repeat=len(chain))))
        weights = np.exp(
            label_sequences @ chain
            + coupling * (np.diff(label_sequences) == 0).sum(axis=1)
        )
        expected += list(weights @ label_sequences / weights.sum())
    np.testing.assert_allclose(
        marginals(log_odds, coupling, offsets), expected, atol=1e-8
    )


def test_per_class_recall_is_high_on_held_out_documents(spark, large):
    true_labels = dict(read_rows(large, "labels", "doc_id", "quality"))
    scored = quality_scores(spark, large).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.95 * len(predictions)


def test_held_out_labels_do_not_leak_into_scores(spark, small, tmp_path):
    labels = read_rows(small, "labels", "doc_id", "quality")
    flipped = [
        (doc_id, label if zlib.crc32(str(doc_id).encode()) % 5 else 1 - label)
        for doc_id, label in labels
    ]
    folder = write_corpus(
        tmp_path, read_rows(small, "documents", "doc_id", "text", "source"), flipped
    )
    assert sorted_rows(quality_scores(spark, folder)) == sorted_rows(
        quality_scores(spark, small)
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, medium, model):
    positive_ids = {
        doc_id
        for doc_id, label in read_rows(medium, "labels", "doc_id", "quality")
        if label
    }
    texts = [
        text
        for doc_id, text in read_rows(medium, "documents", "doc_id", "text")
        if doc_id in positive_ids
    ]
    lines = [
        line for text in texts[:5] for line in text.split("\n") if len(line) > 200
    ][:4]
    lines += ["BUY!! NOW!! " * 40] * 3  # Synthetic low-quality lines.
    scored = model.score(corpus(spark, [(1, "\n".join(lines))])).first()
    assert scored.line_scores[0] > 0.8 and scored.line_scores[-1] < 0.2
    lengths = [len(line.encode()) + 1 for line in lines]
    assert scored.score == pytest.approx(
        np.average(scored.line_scores, weights=lengths)
    )


def test_scores_edge_case_rows_and_long_texts(spark, model):
    docs = [*EDGE_CASE_ROWS, (1, "A short line.\n" * 60_000), (2, "x" * 2_000_000)]
    scored = rows(
        model.score(corpus(spark, docs, "score", "_record", "predicted")),
        "doc_id",
        "score",
        "_record",
    )
    assert [row[0] for row in scored] == [doc[0] for doc in docs]
    assert all(
        0 <= score <= 1 and passthrough == "clash" for _, score, passthrough in scored
    )
    assert scored[0][1] == scored[1][1]


def test_training_respects_max_lines_and_handles_edge_case_labels(spark):
    docs_df = corpus(spark, [*EDGE_CASE_ROWS, (1, "many\n" * 50)], "target", "quality")
    labels_df = frame(
        spark,
        "doc_id long, quality int",
        [(1, 0), (9001, 1), (9001, 1), (9005, None), (None, 0), (5, 0)],
    )
    null_text_model = fit_quality_model(docs_df, labels_df, max_lines=10)
    assert null_text_model.centre[0] == 0
    np.testing.assert_allclose(
        rows(fit_quality_model(docs_df, labels_df.limit(0)).score(docs_df), "score"),
        0.5,
    )

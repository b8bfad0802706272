"""Tests for rule-based PII spans against Python regexes, and for weak supervision. All PII is synthetic."""

import hashlib
import re

import numpy as np
import pytest

from claimtally.llm.pii import find_personal_data
from claimtally.llm.queries import personal_data_findings
from claimtally.llm.weak_labels import estimate_reliabilities, train_classifier
from tests.helpers import rows, sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, sort_rows, read_rows, write_corpus


def digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_card(text: str) -> bool:
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(text)))
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}
TEXT_FRAGMENTS = [
    "1",
    "0",
    "256",
    "0042",
    "4111",
    ".1",
    ".1",
    ".",
    " ",
    "-",
    "+",
    "(",
    "@",
    "a.b",
    "_",
    "😀",
    "\n",
    "٣",
]


def reference_summary(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), index, f"{kind}:{match.start()}:{match.end()}")
        for index, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized = ",".join(span[2] for span in spans)
    return (
        *(serialized.count(kind) for kind in REFERENCE_DETECTORS),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def test_rule_based_spans_match_reference_and_prose_is_not_flagged(
    spark, medium, rng, tmp_path
):
    corpus_docs = read_rows(medium, "documents", "doc_id", "text")
    docs = [
        *corpus_docs,
        *EDGE_CASE_ROWS,
        (2000, "a@b.c_d@e.f"),
        (2001, "é 192.0.2.1," * 20_000),
    ]
    docs += [
        (3000 + i, "".join(rng.choices(TEXT_FRAGMENTS, k=80))) for i in range(1500)
    ]
    actual = sorted_rows(
        personal_data_findings(
            spark, write_corpus(tmp_path, docs, schema="doc_id long, text string")
        )
    )
    expected = sort_rows((doc_id, *reference_summary(text)) for doc_id, text in docs)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert all(
        set(ref_row[-1].split(",")) <= {"", *row[-1].split(",")}
        for row, ref_row in zip(actual, expected)
    )
    prose_doc_ids = {
        doc_id for doc_id, text in corpus_docs if not re.search("[0-9@]", text)
    }
    assert {row[-1] for row in actual if row[0] in prose_doc_ids} == {""}


def test_very_long_numbers_and_words_do_not_hang_or_overflow_stack(spark):
    texts = [
        "7" * 500_000,
        "1 " * 250_000,
        "a" * 500_000 + "@",
        "a@b" + ".c" * 250_000,
        "+1" * 20_000,
    ]
    result_df = find_personal_data(
        corpus(spark, list(enumerate(texts)), "personal_data", "kind")
    )
    rule_based_kinds = [
        [span.kind for span in row.personal_data if span.certain]
        for row in result_df.orderBy("doc_id").collect()
    ]
    assert rule_based_kinds == [[], [], [], ["email"], []]


def test_classifier_accepts_only_candidates_supported_by_labeling_functions(spark):
    cases = {
        "Dear Maria Garcia, welcome.": [("name", "Maria Garcia")],
        "It was signed by Peter Quillfeather.": [("name", "Peter Quillfeather")],
        "please call (202) 555-0142 today": [("local_phone", "(202) 555-0142")],
        "call +1 (202) 555-0142": [("phone", "+1 (202) 555-0142")],
        "her ssn is 123-45-6789": [("ssn", "123-45-6789")],
        "he lives at 12 Madeup Street now": [("address", "12 Madeup Street")],
        "paid by visa 4111 1111 1111 1111": [("card", "4111 1111 1111 1111")],
        "mistyped credit card 4111 1111 1111 1112": [("card", "4111 1111 1111 1112")],
        "order number 9000123456789012": [],
        "see version 300.1.2.3 of the Grand Plan": [],
        "serial 900-00-1234 of Spam Spam": [],
    }
    result_df = find_personal_data(
        corpus(spark, list(enumerate(list(cases) * 5))), keep_text=True
    )
    actual = rows(result_df, "text", "personal_data")
    assert {
        text: [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in actual
    } == cases


def test_recovers_reliabilities_without_labels_and_learns_informative_feature():
    generator = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    labels = np.where(generator.random((50_000, 1)) < 0.3, 1, -1)
    votes = (
        labels
        * np.where(generator.random((50_000, 4)) < accuracies, 1, -1)
        * (generator.random((50_000, 4)) < 0.6)
    )
    features = np.column_stack(
        [
            (labels[:, 0] > 0) == (generator.random(50_000) < 0.9),
            generator.random(50_000) < 0.5,
        ]
    )
    unique_rows, counts = np.unique(
        np.hstack([votes, features]), axis=0, return_counts=True
    )
    estimate = estimate_reliabilities(unique_rows[:, :4], counts)
    assert [estimate.prevalence, *estimate.accuracies] == pytest.approx(
        [0.3, *accuracies], abs=0.02
    )

    weights = train_classifier(unique_rows[:, :4], unique_rows[:, 4:], counts, estimate)
    scores = [
        votes.sum(axis=1),
        estimate.posterior(votes) - 0.5,
        weights[0] + np.hstack([votes, features]) @ weights[1:],
    ]
    majority_acc, label_model_acc, classifier_acc = (
        np.mean((score > 0) == (labels[:, 0] > 0)) for score in scores
    )
    assert majority_acc < label_model_acc < classifier_acc and abs(weights[-1]) < 0.1

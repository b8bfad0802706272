"""Tests that line deduplication drops common lines and preserves the order of the rest."""

from claimtally.llm.line_dedup import drop_common_lines
from tests.helpers import sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, sort_rows

COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def test_drops_lines_that_reach_document_frequency_threshold(spark, as_if_huge):
    docs = [
        (1, "Menu\nfirst\n\n menu\t\r\nÉté"),
        (2, "second\nMENU\n\nété\ntwice\ntwice"),
        (3, "\x0bmenu"),
        (4, "été\n\ntwice\nmenu "),
        (4, "été\n\ntwice\nmenu "),
    ]
    assert sorted_rows(
        drop_common_lines(corpus(spark, docs), min_docs=3), *COLUMNS
    ) == [
        (1, "first\n\nÉté", 5, 2),
        (2, "second\n\nété\ntwice\ntwice", 6, 1),
        (3, "", 1, 1),
        (4, docs[3][1], 4, 0),
        (4, docs[3][1], 4, 0),
    ]


def test_preserves_uncommon_lines_in_edge_case_rows_and_long_texts(spark):
    unique_lines = [f"line {number}" for number in range(50_000)]
    docs = [
        (1, "\nfooter\n".join(unique_lines)),
        *((i, "footer") for i in range(2, 11)),
    ]
    cleaned_df = drop_common_lines(
        corpus(spark, docs + EDGE_CASE_ROWS, "n_lines", "_dropped", "line", "position")
    )
    expected = [
        (doc_id, text or "", (text or "").count("\n") + 1, 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected += [
        (1, "\n".join(unique_lines), 99_999, 49_999),
        *((i, "", 1, 1) for i in range(2, 11)),
    ]
    assert sorted_rows(cleaned_df, *COLUMNS) == sort_rows(expected)
    assert cleaned_df.first()["_dropped"] == "clash"

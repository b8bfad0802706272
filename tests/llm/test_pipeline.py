"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import string
from collections import Counter

import corpus_pipeline
from claimtally.llm import tables
from claimtally.llm.frames import store
from tests.helpers import sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    apply_random_edits,
    random_text,
    write_corpus,
)

CONFLICTING_COLUMNS = [
    "row",
    "score",
    "predicted",
    "digest",
    "contaminated",
    "selected",
    "position",
    "_metadata",
]


def test_each_stage_produces_expected_output(spark, rng, tmp_path):
    benchmark_text = random_text(rng, 30)
    clean = [f"{random_text(rng, 100)}." for _ in range(400)]
    low_quality = [
        f"{letter}{letter}!! " * 80 for letter in string.ascii_uppercase
    ]  # Synthetic test data.
    duplicates = [
        clean[0],
        apply_random_edits(rng, clean[1], 1),
        clean[2].title().lower(),
    ]
    texts = [
        *clean,
        f"{random_text(rng, 70)} {benchmark_text}.",
        *duplicates,
        *low_quality,
    ]
    documents = [
        (i, text, "ab"[i % 2] if i < 100 else "hot", *CONFLICTING_COLUMNS)
        for i, text in enumerate(texts)
    ]
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"{name} string" for name in CONFLICTING_COLUMNS)]
    )
    labels = [(i, int(i < 404)) for i in range(0, len(texts), 2)]
    folder = write_corpus(tmp_path, documents, labels, [(1, benchmark_text)], schema)

    docs_df, outputs = tables.documents(spark, folder), {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, folder))
        outputs[name] = sorted_rows(docs_df)
    assert outputs["quality"] == documents[:404]
    assert outputs["near_duplicates"] == documents[:401]
    assert outputs["decontamination"] == documents[:400]
    assert (
        set(outputs["mixing"]) < set(documents)
        and [row[:-3] for row in outputs["sharding"]] == outputs["mixing"]
    )
    source_counts = Counter(row[2] for row in outputs["mixing"])
    assert all(
        abs(source_counts[name] - quota) < 4
        for name, quota in {"a": 50, "b": 50, "hot": 220}.items()
    )
    assert len({(row.shard, row.source) for row in docs_df.collect()}) == 8 * 3


def test_edge_case_rows_pass_through_without_labels_or_benchmark(spark, rng, tmp_path):
    documents = [
        (*doc, None)
        for doc in [*EDGE_CASE_ROWS, (1, random_text(rng, 80_000)), (2, "another")]
    ]
    sharded_df = corpus_pipeline.run(spark, write_corpus(tmp_path, documents))
    assert Counter(sorted_rows(sharded_df, "doc_id", "text", "source")) == Counter(
        set(documents)
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []

"""Queries that run each operator on a corpus folder and return one summary row per document.

Large outputs, such as texts and lists, are hashed so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from claimtally.llm import tables
from claimtally.llm.decontamination import find_contamination
from claimtally.llm.frames import text_or_empty
from claimtally.llm.jaccard_join import ParityJoin
from claimtally.llm.katz import fit_katz_model
from claimtally.llm.line_dedup import drop_common_lines
from claimtally.llm.mixing import mix_sources
from claimtally.llm.pii import find_personal_data
from claimtally.llm.quality import fit_quality_model
from claimtally.llm.secret_scan import scan_for_secrets
from claimtally.llm.sharding import assign_shards

QUALITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return tables.documents(spark, folder).select("doc_id", "text")


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _summarise_spans(
    spans: Column, base_spans: Column, kinds: tuple[str, ...]
) -> list[Column]:
    """Return per-kind counts and a digest of ``base_spans``, plus all spans formatted as ``kind:start:end``."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    ]


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the ``held_out`` fold."""
    docs = _texts(spark, folder)
    held_out = tables.in_fold(QUALITY_TEST_FOLD)
    model = fit_quality_model(docs, tables.labels(spark, folder).filter(~held_out))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in a mixture that downweights large sources, and whether it is selected."""
    return mix_sources(tables.documents(spark, folder).select("doc_id", "source"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the credentials found in each document, with counts of assignments, access keys and hex strings."""
    kinds = ("assign", "access", "hex")
    base_spans = F.filter("secrets", lambda span: span.kind.isin(*kinds))
    return scan_for_secrets(_texts(spark, folder)).select(
        "doc_id", *_summarise_spans(col("secrets"), base_spans, kinds)
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the PII found in each document, with counts of the matches confirmed by format alone."""
    base_spans = F.filter("personal_data", lambda span: span.certain)
    summary_cols = _summarise_spans(
        col("personal_data"), base_spans, ("email", "ip", "card", "phone")
    )
    return find_personal_data(_texts(spark, folder)).select("doc_id", *summary_cols)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on all but the ``held_out`` fold."""
    docs = _texts(spark, folder)
    held_out = tables.in_fold(LANGUAGE_MODEL_TEST_FOLD)
    model = fit_katz_model(docs.filter(~held_out))
    train_tokens = lit(model.totals.tokens).cast("long").alias("train_tokens")
    scores = model.score(docs.filter(held_out), and_training=True).withColumn(
        "held_out", held_out
    )
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark and the number of benchmark items it matches."""
    return find_contamination(
        _texts(spark, folder), tables.benchmark(spark, folder)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component, identified by its minimum document id."""
    return (
        ParityJoin()
        .groups(_texts(spark, folder))
        .select("doc_id", "n_shingles", "component_id")
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of eight shards of roughly equal size in bytes.

    Changing the shard count moves every boundary, so ``grown_shard`` is always null.
    """
    docs = _texts(spark, folder).withColumn(
        "text_crc32", crc32(text_or_empty().cast("binary"))
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(docs, keep_text=False)
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents, returning line counts and a digest of each remaining text."""
    cleaned = drop_common_lines(_texts(spark, folder))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )

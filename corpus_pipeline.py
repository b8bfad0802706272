"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage takes a session, the previous stage's output, and the corpus folder. All but the last return their
input columns unchanged, regardless of column names. Every stage accepts an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, monotonically_increasing_id, struct

from claimtally.llm import tables
from claimtally.llm.decontamination import find_contamination
from claimtally.llm.frames import store
from claimtally.llm.jaccard_join import ParityJoin
from claimtally.llm.linking import deduplicate_by_group
from claimtally.llm.mixing import mix_sources
from claimtally.llm.quality import fit_quality_model
from claimtally.llm.queries import QUALITY_TEST_FOLD
from claimtally.llm.sharding import assign_shards
from claimtally.sources.storage import job_scope, new_work_folder


def _select_inputs_with_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's inputs, plus all columns in a ``row`` struct so that its output cannot overwrite them."""
    return docs.select(*input_cols, struct("*").alias("row"))


def _row_order_key(docs: DataFrame) -> Column:
    """Return a sort key for the rows' write order, or for their current order if there is no file metadata."""
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return monotonically_increasing_id()
    return struct(length(metadata.file_name), metadata.file_name, metadata.row_index)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the classifier rejects. Null text is scored as empty; without labels all documents are kept."""
    model = fit_quality_model(
        docs, tables.labels(spark, sf_dir).filter(~tables.in_fold(QUALITY_TEST_FOLD))
    )
    return (
        model.score(_select_inputs_with_row(docs, "text"))
        .filter(col("predicted") == 1)
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Each text without words is its own group."""
    return deduplicate_by_group(docs, ParityJoin().groups(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Texts without words are kept."""
    flagged = find_contamination(
        _select_inputs_with_row(docs, "text"), tables.benchmark(spark, sf_dir)
    )
    return flagged.filter(~col("contaminated")).select("row.*")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample sources to their target weights and interleave them. Null sources count as a single source."""
    return (
        mix_sources(_select_inputs_with_row(docs, "doc_id", "source"))
        .filter("selected")
        .orderBy("position")
        .select("row.*")
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``. Shards follow the interleaved order, so each preserves the source mix."""
    return assign_shards(docs, order=_row_order_key(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_target_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each result is written as Parquet, and only the last is kept."""
    docs = tables.documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with job_scope(spark):
        for _, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir), new_work_folder(spark, "shards"))

"""Streaming ingestion of delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from claimtally.operators.portfolio import Portfolio, Source
from claimtally.operators.totals import union_by_name
from claimtally.operators.upsert import get_latest_records
from claimtally.schema import SALES, WARRANTY
from claimtally.sources.deliveries import (
    LINE_ORDER,
    LINE_SCHEMA,
    Dataset,
    Delivery,
    invalid_lines,
    number_batch_lines,
    parse_records,
    valid_records,
)
from claimtally.sources.editions import Edition, OutputFolder
from claimtally.sources.storage import cached
from claimtally.streaming.runner import TriggerConfig, run_stream

_CLAIM_VERSIONS = "claim_versions"
_RECEIPT_SCHEMA = "file_name string, accepted_lines bigint, rejected_lines bigint, units bigint, earliest_sale date, latest_sale date"


def _merge_receipts_by_file(receipts_df: DataFrame) -> DataFrame:
    """Aggregate per-line or partial receipts into one receipt per file."""
    return receipts_df.groupBy("file_name").agg(
        zeroifnull(F.sum("accepted_lines")).alias("accepted_lines"),
        zeroifnull(F.sum("rejected_lines")).alias("rejected_lines"),
        F.sum("units").alias("units"),
        F.min("earliest_sale").alias("earliest_sale"),
        F.max("latest_sale").alias("latest_sale"),
    )


def stream_sales_ingest(
    spark: SparkSession,
    dataset: Dataset,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append the valid lines of incoming sales files to ``accepted_sales`` and the rest to ``rejected_lines``.

    Returns one receipt per file: accepted and rejected line counts, plus total units and the date range of the
    accepted sales. Each micro-batch appends its own ``receipts`` to avoid rescanning ``accepted_sales``.
    """

    def append_batch(batch_df: DataFrame, edition: Edition) -> None:
        with cached(parse_records(number_batch_lines(batch_df), SALES)) as records_df:
            accepted_df = valid_records(records_df)
            rejected_df = invalid_lines(records_df)
            metric_cols = {
                "units": "quantity",
                "earliest_sale": "sale_date",
                "latest_sale": "sale_date",
            }
            line_receipts = [
                accepted_df.withColumns(
                    {"accepted_lines": lit(1)}
                    | {name: col(column) for name, column in metric_cols.items()}
                ),
                rejected_df.withColumn("rejected_lines", lit(1)),
            ]
            tables = {
                "accepted_sales": accepted_df,
                "rejected_lines": rejected_df,
                "receipts": _merge_receipts_by_file(union_by_name(line_receipts)),
            }
            edition.write_all(append=tables)

    lines = Delivery.of(spark, dataset).stream(SALES, pace.files_per_batch)
    edition = run_stream(lines, OutputFolder(spark, output_dir), append_batch, pace)
    return _merge_receipts_by_file(edition.read_or_empty("receipts", _RECEIPT_SCHEMA))


def current_claims(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest version of each claim from :func:`stream_claim_status_upsert`, with its ``source_file``."""
    latest_df = get_latest_records(
        OutputFolder(spark, output_dir).read(_CLAIM_VERSIONS), WARRANTY
    )
    return latest_df.select(*WARRANTY.columns, col("file_name").alias("source_file"))


def stream_claim_status_upsert(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    dataset: Dataset | None = None,
    pace: TriggerConfig = TriggerConfig(),
    compact_after: int = 16,
) -> DataFrame:
    """Upsert new claims and repair status updates from incoming warranty files.

    The table is seeded with the claims in ``source``. Files are read from ``dataset``, which defaults to ``source``.
    Each claim version records its file name and line number, so late-arriving data never overwrites a newer version.
    To avoid rewriting the whole table for each file, a micro-batch appends only its own rows. Versions are
    deduplicated on read, and compaction permanently drops superseded ones every ``compact_after`` batches.
    """
    output = OutputFolder(spark, output_dir)
    lines = Delivery.of(spark, dataset or source).stream(WARRANTY, pace.files_per_batch)
    if _CLAIM_VERSIONS not in output.current().table_names:
        null_order_cols = {
            name: lit(None).cast(LINE_SCHEMA[name].dataType) for name in LINE_ORDER
        }
        with output.publish() as initial_edition:
            initial_edition.write(
                _CLAIM_VERSIONS,
                Portfolio.of(spark, source)
                .distinct(WARRANTY)
                .withColumns(null_order_cols),
            )

    def upsert_batch(batch_df: DataFrame, edition: Edition) -> None:
        with cached(
            parse_records(number_batch_lines(batch_df), WARRANTY)
        ) as records_df:
            updates_df = valid_records(records_df)
            rejects = {"rejected_lines": invalid_lines(records_df)}
            if len(edition.folders(_CLAIM_VERSIONS)) < compact_after:
                edition.write_all(
                    append={
                        _CLAIM_VERSIONS: get_latest_records(updates_df, WARRANTY),
                        **rejects,
                    }
                )
            else:
                versions_df = edition.read(_CLAIM_VERSIONS).unionByName(updates_df)
                edition.write_all(
                    {_CLAIM_VERSIONS: get_latest_records(versions_df, WARRANTY)},
                    append=rejects,
                )

    run_stream(lines, output, upsert_batch, pace)
    return current_claims(spark, output.path)

"""Atomically upsert a delivery into all five stored tables, then refresh the audit and the reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    lit,
    when,
    zeroifnull,
)

from claimtally.concurrency import JobPool
from claimtally.defaults import AS_OF
from claimtally.operators.portfolio import Portfolio, Source
from claimtally.operators.totals import union_by_name, totals, with_revenue
from claimtally.operators.upsert import get_latest_records, upsert
from claimtally.plans.audit import data_quality_audit
from claimtally.plans.export import exporting
from claimtally.plans.layout import publish_table
from claimtally.plans.reviews import RISK_GRAINS
from claimtally.reports.quality import repeated_ids
from claimtally.schema import STORES, TABLES, Table
from claimtally.sources.deliveries import (
    Dataset,
    Delivery,
    invalid_lines,
    valid_records,
)
from claimtally.sources.editions import OutputFolder, use_sorted_buckets
from claimtally.sources.storage import job_scope

_COUNTRY_PRODUCT_GRAIN = ("country", "product_id")


def _update_tables(
    existing: Portfolio, delivery: Delivery, output: OutputFolder
) -> None:
    """Publish the five updated tables in one edition, along with ``skipped_files`` and ``invalid_lines``."""

    def upsert_table(table: Table) -> list[DataFrame]:
        missing_columns = array_except(lit(table.columns), "names").alias(
            "missing_names"
        )
        skipped = (
            delivery.files(table)
            .filter(array_contains("places", 0))
            .select("file_name", missing_columns)
        )
        records = delivery.stored_records(table).join(skipped, "file_name", "left_anti")
        updated = upsert(
            existing.distinct(table),
            get_latest_records(valid_records(records), table),
            table,
        )
        publish_table(edition, table, updated.select(table.columns))
        return [
            df.select(lit(table.name).alias("table_name"), "*")
            for df in (skipped, invalid_lines(records))
        ]

    with output.publish() as edition:
        with JobPool(output.spark) as pool:
            skipped_dfs, invalid_dfs = zip(*pool.map(upsert_table, TABLES))
        edition.write_all(
            {
                "skipped_files": union_by_name(skipped_dfs),
                "invalid_lines": union_by_name(invalid_dfs),
            }
        )


def _preaggregate_sales(spark: SparkSession, portfolio: Portfolio) -> Portfolio:
    """Aggregate the updated sales in one pass for the reports, the audit's date range and the snapshot comparison."""
    grains = [*RISK_GRAINS, ("sale_date",)]
    # With duplicate store ids, the country lookup join would fan out and double-count sales in all other aggregates.
    if repeated_ids(spark, portfolio, STORES).isEmpty():
        grains.append(_COUNTRY_PRODUCT_GRAIN)
    with use_sorted_buckets(spark):
        return portfolio.summarised(*grains)


def _compare_snapshots(**snapshots: Portfolio) -> DataFrame:
    """Return sales, claims and revenue by country and category name, with one column per measure and snapshot."""

    def aggregate_snapshot(snapshot_name: str) -> DataFrame:
        portfolio = snapshots[snapshot_name]
        # High-precision decimal arithmetic is slow, so sum the units before multiplying by price.
        sales = totals(
            portfolio.experience(*_COUNTRY_PRODUCT_GRAIN), *_COUNTRY_PRODUCT_GRAIN
        )
        return with_revenue(portfolio.with_catalog(sales)).withColumn(
            "state", lit(snapshot_name)
        )

    metrics = [
        zeroifnull(F.sum(when(col("state") == snapshot_name, col(measure)))).alias(
            f"{name}_{snapshot_name}"
        )
        for name, measure in {
            "sales": "sales_exposure",
            "claims": "claims",
            "revenue": "revenue",
        }.items()
        for snapshot_name in snapshots
    ]
    return (
        union_by_name(map(aggregate_snapshot, snapshots))
        .groupBy("country", "category_name")
        .agg(*metrics)
    )


def update_and_republish(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    dataset: Dataset | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Upsert a delivery into all tables, audit them, rewrite the CSV risk reports, and return before/after totals.

    Files are read by header name from ``dataset``, which defaults to ``source``; files with missing columns are
    skipped. The latest valid record for each key is applied and no rows are deleted, so the upsert is idempotent.

    All five tables are published atomically to the ``tables`` subfolder, which can be the ``source`` of the next
    run. Audit findings are written to ``audit``, and each report to ``reports/<report>.csv``.
    """
    before = Portfolio.of(spark, source)
    output = OutputFolder(spark, output_dir)
    with job_scope(spark):
        _update_tables(
            before,
            Delivery.of(spark, dataset or source, by_header=True),
            output.child("tables"),
        )
        after = _preaggregate_sales(
            spark, Portfolio.of(spark, output.child("tables").path)
        )
        data_quality_audit(spark, after, output.child("audit").path, as_of=as_of)
        with exporting(after, output.child("reports")) as edition:
            return edition.write(
                "movements", _compare_snapshots(before=before, after=after)
            )

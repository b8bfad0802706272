"""Export CSV risk reports directly from delivered CSV files, for analysts who work outside Spark."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimtally.concurrency import JobPool
from claimtally.defaults import MIN_EXPOSURE
from claimtally.operators.portfolio import Portfolio
from claimtally.operators.upsert import get_latest_records
from claimtally.plans.load import publish_header_check
from claimtally.plans.reviews import RISK_GRAINS
from claimtally.reports import scenarios, scores, timing
from claimtally.schema import TABLES, Table
from claimtally.sources import storage
from claimtally.sources.deliveries import Dataset, Delivery
from claimtally.sources.editions import WRITE_OPTIONS, Edition, OutputFolder


def read_leniently(spark: SparkSession, delivery: Delivery) -> Portfolio:
    """Build a portfolio from the latest well-formed record for each key in a delivery.

    Unlike in a load, unparseable values become null, and length and foreign key constraints are not enforced.
    """

    def read_table(table: Table) -> DataFrame:
        keyed_records = delivery.stored_records(table).filter(
            col(table.key).isNotNull()
        )
        return storage.materialise(
            get_latest_records(keyed_records, table).select(table.columns), table.name
        )

    with JobPool(spark) as pool:
        tables = dict(zip(TABLES, pool.map(read_table, TABLES)))
    return Portfolio(tables.get, unique_keys=[table.name for table in TABLES])


@contextmanager
def exporting(
    portfolio: Portfolio, output: OutputFolder, min_exposure: int = MIN_EXPOSURE
) -> Iterator[Edition]:
    """Open an edition for the eleven risk reports, and export each as ``<report>.csv`` after it is committed.

    The CSV files have stable paths directly under the output folder, so that spreadsheets and dashboards can
    reference them. A run that is interrupted before the commit leaves them unchanged.
    """
    reports = {
        "actuarial_summary": scores.portfolio_summary,
        "risk_by_category": partial(scores.risk_by_category, min_exposure=min_exposure),
        "top_risky_products": partial(
            scores.risk_by_product, min_exposure=min_exposure
        ),
        "risk_by_store": partial(scores.risk_by_store, min_exposure=min_exposure),
        "risk_by_country": partial(scores.risk_by_country, min_exposure=min_exposure),
        "risk_by_price_segment": scores.risk_by_price_segment,
        "risk_by_lifecycle_stage": scores.risk_by_lifecycle_stage,
        "monthly_claim_trends": scores.monthly_claim_trends,
        "claim_timing": timing.claim_timing_unrounded,
        "risk_score_summary": partial(
            scores.risk_score_summary, min_exposure=min_exposure
        ),
        "stress_test_results": scenarios.stress_test_results,
    }
    spark = output.spark
    aggregated = portfolio.summarised(*RISK_GRAINS)

    def stage_csv(name: str) -> str:
        # Row counts are bounded by the number of stores, products or months, so each report fits in one file.
        report_df = edition.write(name, reports[name](spark, aggregated).coalesce(1))
        report_df.coalesce(1).write.options(**WRITE_OPTIONS["csv"]).csv(
            f"{staging_dir}/{name}"
        )
        (file,) = storage.list_matching(spark, f"{staging_dir}/{name}/*.csv")
        return f"{staging_dir}/{name}/{file.name}"

    with storage.scratch_folder(spark, "csv") as staging_dir:
        with output.publish() as edition, JobPool(spark) as pool:
            pending_paths = pool.map(stage_csv, reports)
            yield edition
            staged_paths = dict(zip(reports, pending_paths))
        for name, staged_path in staged_paths.items():
            storage.replace_file(spark, staged_path, f"{output.path}/{name}.csv")


def warranty_experience_export(
    spark: SparkSession,
    dataset: Dataset,
    output_dir: str | None = None,
    header_check: DataFrame | None = None,
    *,
    min_exposure: int = MIN_EXPOSURE,
    by_header: bool = False,
) -> DataFrame:
    """Write eleven risk reports as ``<report>.csv`` with headers, and return the ten riskiest product names.

    Each run overwrites the files. The reports, their underlying rows (``sale_claim_master``) and ``header_check``
    are also published as Parquet. Fields are mapped by position unless ``by_header`` is set. If the same files
    were already loaded, pass that load's ``header_check`` to avoid checking them again.
    """
    delivery = Delivery.of(spark, dataset, by_header)
    with storage.job_scope(spark):
        portfolio = read_leniently(spark, delivery)
        with exporting(
            portfolio, OutputFolder(spark, output_dir), min_exposure
        ) as edition:
            edition.write(
                "sale_claim_master", scores.sale_claim_master(spark, portfolio)
            )
            publish_header_check(edition, delivery, header_check)
    return edition.read("risk_score_summary")

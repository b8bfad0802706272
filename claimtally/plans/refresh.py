"""Run the nightly pipeline stages in order from a single entry point, resuming after an interruption."""

from __future__ import annotations

from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from claimtally.defaults import AS_OF
from claimtally.operators.portfolio import Portfolio
from claimtally.plans import audit, export, load, reviews
from claimtally.reports.products import yearly_trade
from claimtally.sources.deliveries import Dataset, Delivery
from claimtally.sources.editions import OutputFolder
from claimtally.sources.storage import job_scope


def full_refresh(
    spark: SparkSession,
    dataset: Dataset,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    by_header: bool = False,
) -> DataFrame:
    """Load a delivery, audit and profile it, and publish all reports. Returns yearly totals of the loaded sales.

    Each stage publishes to a subfolder named after it, and completed stages are recorded in the output folder's
    metadata. A restart resumes at the first incomplete stage. If the delivered files or the options have
    changed, all stages run again. The load and the export share the parsed records and the header check,
    and the other stages share one set of aggregates.
    """
    delivery = Delivery.of(spark, dataset, by_header)
    output = OutputFolder(spark, output_dir)
    tables_path = output.child("tables").path

    @cache
    def get_aggregated_portfolio() -> Portfolio:
        return Portfolio.of(spark, tables_path).summarised(*reviews.BUSINESS_GRAINS)

    def publish_export(folder: str) -> None:
        export.warranty_experience_export(
            spark, delivery, folder, output.child("tables").read("header_check")
        )

    def publish_overview(folder: str) -> None:
        with OutputFolder(spark, folder).publish() as edition:
            edition.write(
                "yearly_trade", yearly_trade(spark, get_aggregated_portfolio())
            )

    stages = {
        "tables": lambda folder: load.load_star_schema(spark, delivery, folder),
        "audit": lambda folder: audit.data_quality_audit(
            spark, get_aggregated_portfolio(), folder, as_of=as_of
        ),
        "profile": lambda folder: reviews.exploratory_profile(
            spark, get_aggregated_portfolio(), folder
        ),
        "business": lambda folder: reviews.business_report(
            spark, get_aggregated_portfolio(), folder
        ),
        "risk": lambda folder: reviews.risk_review(
            spark, get_aggregated_portfolio(), folder
        ),
        "export": publish_export,
        "overview": publish_overview,
    }
    inputs = {
        "delivery": delivery.fingerprint(),
        "as_of": as_of.isoformat(),
        "by_header": by_header,
    }
    checkpoint = output.current().note
    completed_stages = (
        checkpoint["finished"] if checkpoint.get("inputs") == inputs else []
    )
    with job_scope(spark):
        for name, run_stage in stages.items():
            if name not in completed_stages:
                completed_stages = [*completed_stages, name]
                with output.publish(inputs=inputs, finished=completed_stages):
                    run_stage(output.child(name).path)
    return output.child("overview").read("yearly_trade")

"""Streaming jobs that maintain running aggregates over typed sales and claims.

Static tables are read from ``source``. The streamed table is read from ``arrivals``, which defaults to ``source``.
"""

from __future__ import annotations

import uuid
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from claimtally.defaults import AS_OF, MIN_EXPOSURE
from claimtally.functions import rules
from claimtally.functions.dates import month_start
from claimtally.operators.history import read_by_keys
from claimtally.operators.portfolio import Portfolio, Source
from claimtally.operators.totals import (
    compare_to_portfolio,
    union_by_name,
    totals,
    with_revenue,
)
from claimtally.schema import SALES, WARRANTY
from claimtally.sources.editions import Edition, OutputFolder
from claimtally.sources.storage import fingerprint
from claimtally.sources.tables import stream_table
from claimtally.streaming.runner import TriggerConfig, deduplicate_stream, run_stream

_STORE_MONTHS_SCHEMA = "store_id string, sales_month date, transactions bigint, units_sold bigint, revenue decimal(38,2)"
_PRODUCT_CLAIMS_SCHEMA = "product_id string, claims bigint"
_WATCH_LIST_SCHEMA = "product_id string, sales_exposure bigint, claims bigint, claim_rate_pct double, relative_risk_index double"


def stream_quality_monitor(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    arrivals: str | None = None,
    as_of: date = AS_OF,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count data quality violations in incoming sales per store and write them to ``store_quality``.

    Duplicates are counted too, because this measures the data a store sends rather than what it sold.
    """
    portfolio = Portfolio.of(spark, source)
    sales = stream_table(spark, arrivals or source, SALES, pace.files_per_batch)
    violations = rules.sale_violations(as_of)
    counts = (
        portfolio.with_product(portfolio.with_store(sales))
        .groupBy("store_id")
        .agg(
            count("*").alias("rows_seen"),
            *[
                count_if(is_violated).alias(name)
                for name, is_violated in violations.items()
            ],
            count_if(rules.has_any_violation(violations)).alias("bad_rows"),
        )
    )

    def write_counts(batch: DataFrame, edition: Edition) -> None:
        edition.write("store_quality", batch)

    edition = run_stream(
        counts, OutputFolder(spark, output_dir), write_counts, pace, "complete"
    )
    return edition.read_or_empty("store_quality", counts.schema)


def stream_store_monthly_units(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    arrivals: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``store_months``: transactions, units and revenue per known store and month of sale.

    Sales are deduplicated across batches, and late-arriving sales count towards the month of their sale date.
    """
    portfolio = Portfolio.of(spark, source)
    sales = stream_table(spark, arrivals or source, SALES, pace.files_per_batch).filter(
        col("sale_date").isNotNull()
    )

    def add_to_totals(new_sales: DataFrame, edition: Edition) -> None:
        product_months = (
            new_sales.join(portfolio.stores, "store_id", "left_semi")
            .groupBy(
                "store_id", month_start("sale_date").alias("sales_month"), "product_id"
            )
            .agg(
                count("*").alias("transactions"), F.sum("quantity").alias("units_sold")
            )
        )
        existing = edition.read_or_empty("store_months", _STORE_MONTHS_SCHEMA)
        increments = with_revenue(portfolio.with_product(product_months)).select(
            existing.columns
        )
        sums = [
            F.sum(name).alias(name)
            for name in ("transactions", "units_sold", "revenue")
        ]
        edition.write(
            "store_months",
            existing.unionByName(increments)
            .groupBy("store_id", "sales_month")
            .agg(*sums),
        )

    edition = run_stream(
        deduplicate_stream(sales),
        OutputFolder(spark, output_dir),
        add_to_totals,
        pace,
        "update",
    )
    return edition.read_or_empty("store_months", _STORE_MONTHS_SCHEMA)


def stream_product_risk_watch(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    arrivals: str | None = None,
    min_exposure: int = MIN_EXPOSURE,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``watch_list`` as claims arrive: the products whose claim rate is above the portfolio's.

    Sales are treated as a static snapshot. Each claim also raises the portfolio's rate, so the list is
    recomputed from the running counts after every batch, and products can drop off it.

    Each claim's product is looked up in ``sale_products``, which is bucketed by sale id. When ``source`` is a folder,
    that table is rebuilt only if a run finds that the sales or product files have changed.
    """
    portfolio = Portfolio.of(spark, source)
    claims = stream_table(
        spark, arrivals or source, WARRANTY, pace.files_per_batch
    ).select("claim_id", "sale_id")

    @cache
    def get_sales_version() -> str:
        # A Portfolio may filter its files or have none, so a file fingerprint cannot show that it is unchanged.
        is_folder = not isinstance(source, Portfolio)
        return (
            fingerprint(portfolio.stored(SALES), portfolio.products)
            if is_folder
            else uuid.uuid4().hex
        )

    def index_sales(edition: Edition) -> None:
        sales = portfolio.fold_unknown_products(portfolio.distinct(SALES, "product_id"))
        sales = edition.write_bucketed("sale_products", sales, "sale_id")
        edition.write(
            "product_exposure",
            sales.groupBy("product_id").agg(count("*").alias("sales_exposure")),
        )
        edition.note["sales_version"] = get_sales_version()

    def update_watch_list(new_claims: DataFrame, edition: Edition) -> None:
        if edition.note.get("sales_version") != get_sales_version():
            index_sales(edition)
        sales = read_by_keys(edition, "sale_products", new_claims.select("sale_id"))
        increments = sales.join(
            new_claims.groupBy("sale_id").agg(count("*").alias("claims")), "sale_id"
        )
        existing = edition.read_or_empty("product_claims", _PRODUCT_CLAIMS_SCHEMA)
        counts = edition.write(
            "product_claims",
            totals(union_by_name([existing, increments]), "product_id"),
        )
        watch_list = (
            compare_to_portfolio(
                totals(
                    union_by_name([edition.read("product_exposure"), counts]),
                    "product_id",
                )
            )
            .filter(
                col("product_id").isNotNull() & (col("sales_exposure") >= min_exposure)
            )
            .filter(col("relative_risk_index") > 0)
            .select(
                "product_id",
                "sales_exposure",
                "claims",
                "claim_rate_pct",
                "relative_risk_index",
            )
        )
        edition.write("watch_list", watch_list)

    output = OutputFolder(spark, output_dir)
    edition = run_stream(
        deduplicate_stream(claims), output, update_watch_list, pace, "update"
    )
    return edition.read_or_empty("watch_list", _WATCH_LIST_SCHEMA)

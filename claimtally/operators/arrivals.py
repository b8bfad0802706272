"""Incrementally match claims to sales across batches that may be duplicated or arrive out of order.

Ingested sales and claims are deduplicated and bucketed by id, so only the incoming batch is shuffled, never the
history. Unmatched claims are stored as a pending count per sale id and resolved when the sale arrives.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnull, lit

from claimtally.concurrency import JobPool
from claimtally.operators.history import (
    read_by_keys,
    filter_new_records,
    delete_by_keys,
)
from claimtally.operators.totals import totals
from claimtally.sources.editions import Edition
from claimtally.sources.storage import materialise

_ARRIVED_SALES_TABLE = "arrived_sales"
_ARRIVED_CLAIMS_TABLE = "arrived_claims"
_WAITING_CLAIMS_TABLE = "waiting_claims"


class BatchChanges(NamedTuple):
    """The changes from one batch: new sales, and the new or existing sales with newly matched ``claims``."""

    sales: DataFrame
    claimed_sales: DataFrame


def ingest_batch(edition: Edition, sales: DataFrame, claims: DataFrame) -> BatchChanges:
    """Ingest a batch into an open edition. Each sale and matched claim is reported exactly once across batches."""

    def append_new_records(table_name: str, df: DataFrame, key: str) -> DataFrame:
        return edition.append(
            table_name, filter_new_records(edition, table_name, df, key), bucket_by=key
        )

    sales = sales.select("sale_id", "sale_date", "product_id", "quantity")
    claims = claims.select("claim_id", "sale_id")
    with JobPool(sales.sparkSession) as pool:
        table_names = (_ARRIVED_SALES_TABLE, _ARRIVED_CLAIMS_TABLE)
        keys = ("sale_id", "claim_id")
        new_sales, new_claims = pool.map(
            append_new_records, table_names, (sales, claims), keys
        )

    counts = (
        new_claims.dropna(subset="sale_id")
        .groupBy("sale_id")
        .agg(count("*").alias("claims"))
    )
    matched_sales = read_by_keys(
        edition, _ARRIVED_SALES_TABLE, counts.select("sale_id")
    ).withColumn("found", lit(True))
    joined = materialise(counts.join(matched_sales, "sale_id", "left"), "claimed-sales")
    claimed_sales = joined.filter("found").drop("found")
    if _WAITING_CLAIMS_TABLE in edition.table_names:
        resolved_claims = totals(
            delete_by_keys(edition, _WAITING_CLAIMS_TABLE, new_sales.select("sale_id")),
            "sale_id",
        )
        claimed_sales = claimed_sales.unionByName(
            new_sales.join(resolved_claims, "sale_id")
        )
    edition.append(
        _WAITING_CLAIMS_TABLE,
        joined.filter(isnull("found")).select(counts.columns),
        bucket_by="sale_id",
    )
    return BatchChanges(new_sales, claimed_sales)

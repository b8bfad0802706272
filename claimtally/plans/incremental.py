"""Incrementally update monthly exposure and claim totals per product."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, isnull, lit, xxhash64

from claimtally.functions.dates import month_start
from claimtally.operators.arrivals import BatchChanges, ingest_batch
from claimtally.operators.portfolio import Portfolio, Source
from claimtally.operators.totals import union_by_name, totals
from claimtally.schema import SALES, WARRANTY, Table
from claimtally.sources.editions import Edition, OutputFolder
from claimtally.sources.storage import job_scope

_TABLE = "monthly_experience"
_SCHEMA = "sale_month date, product_id string, sales_exposure bigint, units_sold bigint, claims bigint"
_DATE_COLUMNS = {SALES: "sale_date", WARRANTY: "claim_date"}


def append_to_ledger(edition: Edition, changes: BatchChanges) -> None:
    """Add new sales and claims to the experience table of an open edition."""
    group_keys = [month_start("sale_date").alias("sale_month"), "product_id"]
    partial_totals = [
        edition.read_or_empty(_TABLE, _SCHEMA),
        changes.sales.select(
            *group_keys,
            lit(1).alias("sales_exposure"),
            col("quantity").alias("units_sold"),
        ),
        changes.claimed_sales.select(*group_keys, "claims"),
    ]
    edition.write(
        _TABLE,
        totals(union_by_name(partial_totals), "sale_month", "product_id").fillna(0),
    )


class ExperienceLedger:
    """A stored table of sales, units and claims aggregated by sale month and product.

    Claims are attributed to the month of sale, so a late-arriving claim restates an earlier month. The result
    matches a full recomputation regardless of how the sales and claims are batched.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self._output = OutputFolder(spark, output_dir)

    def read(self) -> DataFrame:
        return self._output.current().read_or_empty(_TABLE, _SCHEMA)

    def applied_batches(self) -> list[str]:
        return self._output.current().note.get("batches", [])

    def applied_days(self) -> dict[str, str]:
        """Return the last applied checksum for each table and day."""
        return self._output.current().note.get("days", {})

    def apply(
        self,
        batch_name: str,
        sales: DataFrame,
        claims: DataFrame,
        checksums: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically merge a batch into the table. Skip it if a batch with the same name was already applied."""
        applied = self.applied_batches()
        if batch_name in applied:
            return
        metadata = {
            "batches": [*applied, batch_name],
            "days": self.applied_days() | dict(checksums or {}),
        }
        with job_scope(self._output.spark), self._output.publish(**metadata) as edition:
            append_to_ledger(edition, ingest_batch(edition, sales, claims))


def _compute_daily_checksums(portfolio: Portfolio) -> list[Row]:
    """Return one row per ``table`` and ``day``, with a ``label`` and a key ``checksum`` for detecting new rows."""

    def checksum_by_day(table: Table) -> DataFrame:
        checksum = F.hex(xxhash64(F.sum(xxhash64(table.key).cast("decimal(38,0)"))))
        day = col(_DATE_COLUMNS[table]).alias("day")
        return (
            portfolio.stored(table)
            .groupBy(lit(table.name).alias("table"), day)
            .agg(checksum.alias("checksum"))
        )

    df = union_by_name(map(checksum_by_day, _DATE_COLUMNS)).withColumn(
        "label", concat_ws(" ", "table", "day")
    )
    return sorted(df.collect(), key=lambda row: row.label)


def _in_period(day: date | None, start: date | None, end: date | None) -> bool:
    """Return whether ``day`` is in ``[start, end)``. Null dates belong to the final, open-ended period."""
    return (
        end is None
        if day is None
        else (start is None or start <= day) and (end is None or day < end)
    )


def _filter_changed_days(
    portfolio: Portfolio, table: Table, changed_days: Iterable[Row]
) -> DataFrame:
    column = _DATE_COLUMNS[table]
    days = [row.day for row in changed_days if row.table == table.name]
    in_list = ", ".join(f"DATE '{day}'" for day in days if day) or "NULL"
    return portfolio.stored(table).filter(
        expr(f"{column} IN ({in_list})") | (isnull(column) & lit(None in days))
    )


def incremental_experience_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    cuts: Sequence[date] = (date(2024, 1, 1), date(2025, 1, 1)),
) -> DataFrame:
    """Incrementally refresh an :class:`ExperienceLedger` from the source, and return its table.

    A single scan of the ids finds every day, however old, that has new rows since it was last applied. These days
    are applied in batches with ``cuts`` as the boundaries, using the sale date for sales and the claim date for
    claims. A rerun ingests only new rows, resumes after an interruption, and writes nothing if nothing has changed.
    """
    portfolio = Portfolio.of(spark, source)
    ledger = ExperienceLedger(spark, output_dir)
    applied = ledger.applied_days()
    cuts = sorted(cuts)
    changed_days = [
        row
        for row in _compute_daily_checksums(portfolio)
        if applied.get(row.label) != row.checksum
    ]
    for start, end in zip([None, *cuts], [*cuts, None]):
        if batch := [row for row in changed_days if _in_period(row.day, start, end)]:
            checksums = {row.label: row.checksum for row in batch}
            name = f"{start or ''}..{end or ''} {hashlib.sha256(repr(checksums).encode()).hexdigest()[:16]}"
            ledger.apply(
                name,
                *(
                    _filter_changed_days(portfolio, table, batch)
                    for table in (SALES, WARRANTY)
                ),
                checksums,
            )
    return ledger.read()

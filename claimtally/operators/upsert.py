"""Upsert incoming records into an existing table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from claimtally.schema import Table
from claimtally.sources.deliveries import LINE_ORDER


def get_latest_records(records: DataFrame, table: Table) -> DataFrame:
    """Return the latest record per key, ordered by file name and line number. A null file name sorts as oldest.

    Uses an aggregation rather than a window so that hot keys are partially aggregated before the shuffle.
    """
    latest = F.max(struct(*LINE_ORDER, *table.value_columns))
    return (
        records.groupBy(table.key)
        .agg(latest.alias("newest"))
        .select(table.key, "newest.*")
    )


def upsert(target: DataFrame, changes: DataFrame, table: Table) -> DataFrame:
    """Insert new rows and fully overwrite matching ones, including with nulls. Keys must be unique on each side.

    Returns the merged table with ``merge_action`` (``inserted``, ``updated`` or ``unchanged``) and
    ``before``, a struct of the previous values in ``target``.
    """
    values = struct(*table.value_columns)
    before, after = col("before"), col("after")
    action = (
        when(before.isNull(), "inserted")
        .when(before != after, "updated")
        .otherwise("unchanged")
    )
    return (
        target.select(table.key, values.alias("before"))
        .join(changes.select(table.key, values.alias("after")), table.key, "full")
        .withColumn("merged", coalesce(after, before))
        .select(table.key, "merged.*", action.alias("merge_action"), "before")
    )

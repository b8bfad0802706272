"""Look up a batch's keys in a history table without shuffling that table.

Small key sets are pushed down as a filter, letting Spark skip buckets, files and pages. Larger sets are semi-joined
to one partition directory at a time, so only the keys are shuffled when the table is bucketed by the join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from claimtally.operators.totals import union_by_name
from claimtally.sources.editions import Edition
from claimtally.sources.storage import materialise

_SMALL_KEY_COUNT = 100


def _match_rows_by_partition(
    edition: Edition, table_name: str, keys: DataFrame
) -> dict[str, DataFrame]:
    partitions = edition.read_parts(table_name)
    if not partitions:
        return {}
    (key,), keys = keys.columns, keys.dropna().distinct()
    key_values = [value for (value,) in keys.take(_SMALL_KEY_COUNT + 1)]
    if len(key_values) <= _SMALL_KEY_COUNT:
        return {
            label: partition.filter(col(key).isin(key_values))
            for label, partition in partitions.items()
        }
    return {
        label: partition.join(keys, key, "left_semi")
        for label, partition in partitions.items()
    }


def read_by_keys(edition: Edition, table_name: str, keys: DataFrame) -> DataFrame:
    """Read the rows of a stored table whose key is in the single-column DataFrame ``keys``."""
    return union_by_name(_match_rows_by_partition(edition, table_name, keys).values())


def filter_new_records(
    edition: Edition, table_name: str, rows: DataFrame, key: str
) -> DataFrame:
    """Deduplicate ``rows`` by key and drop those whose key already exists in the table."""
    rows = rows.dropDuplicates([key])
    if table_name not in edition.table_names:
        return rows
    return rows.join(
        read_by_keys(edition, table_name, rows.select(key)), key, "left_anti"
    )


def delete_by_keys(edition: Edition, table_name: str, keys: DataFrame) -> DataFrame:
    """Delete the rows matching ``keys`` from a stored table and return them. Only affected partitions are rewritten."""
    matches = _match_rows_by_partition(edition, table_name, keys)
    deleted = materialise(
        union_by_name(
            rows.withColumn("label", lit(label)) for label, rows in matches.items()
        ),
        "withdrawn",
    )
    for (label,) in deleted.select("label").distinct().collect():
        partition = edition.read(table_name, label.__eq__)
        remaining = partition.join(
            deleted.select(keys.columns).distinct(), keys.columns, "left_anti"
        )
        edition.rewrite_parts(
            table_name, [label], remaining.select(partition.columns), label
        )
    return deleted.drop("label")

"""Load delivered CSV files into the five typed tables, recording the outcome of every line."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import Future
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from claimtally.concurrency import JobPool
from claimtally.functions.csv_fields import normalise_header, split_fields
from claimtally.operators.skew import find_hot_keys, lookup_join, mark_last
from claimtally.operators.totals import union_by_name
from claimtally.plans.layout import publish_table
from claimtally.schema import SALES, TABLES, Table
from claimtally.sources.deliveries import (
    LINE_COLUMNS,
    LINE_ORDER,
    Dataset,
    Delivery,
    is_data_line,
    is_malformed,
)
from claimtally.sources.editions import Edition, OutputFolder
from claimtally.sources.storage import cached, job_scope

_LOG = logging.getLogger(__name__)


def _build_header_check(
    delivery: Delivery, read_lines: Callable[[Table], DataFrame]
) -> DataFrame:
    """Build the per-file header check. ``read_lines`` must return all of a table's lines with a ``malformed`` flag."""

    def label_lines(table: Table) -> DataFrame:
        lines = delivery.with_empty_files(read_lines(table), table)
        expected_header = ",".join(table.columns)
        return lines.withColumns(
            {"source_table": lit(table.delivery_name), "declared": lit(expected_header)}
        )

    header = normalise_header(F.max(when(col("line_no") == 1, col("line_text"))))
    lines = union_by_name(
        label_lines(table) for table in TABLES if delivery.includes(table)
    )
    files = lines.groupBy("source_table", "file_name", "declared").agg(
        header.alias("header"),
        header.eqNullSafe(col("declared")).alias("header_ok"),
        count_if(is_data_line()).alias("data_lines"),
        count_if(is_data_line() & col("malformed")).alias("malformed_lines"),
    )
    return files.drop("declared")


def check_csv_headers(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return each file's normalised header, whether it matches the schema, and its malformed line count.

    Use this as a pre-load check. The delivery need not include every table.
    """
    delivery = Delivery.of(spark, dataset)
    if not any(map(delivery.includes, TABLES)):
        raise FileNotFoundError(f"There are no delivered files in {dataset}")

    def read_lines(table: Table) -> DataFrame:
        return delivery.lines(table).withColumn(
            "malformed", is_malformed(split_fields(col("line_text")), table)
        )

    return _build_header_check(delivery, read_lines)


def publish_header_check(
    edition: Edition, delivery: Delivery, header_check: DataFrame | None = None
) -> None:
    """Write ``header_check`` for a parsed delivery, and warn if a file with a mismatched header was read by position.

    Pass an earlier job's ``header_check`` for the same files to avoid reading them again.
    """

    def read_lines(table: Table) -> DataFrame:
        malformed = (col("problem") == "malformed").alias("malformed")
        parsed = delivery.stored_records(table).select(*LINE_COLUMNS, malformed)
        return union_by_name([parsed, delivery.lines(table).filter(~is_data_line())])

    if header_check is None:
        header_check = _build_header_check(delivery, read_lines)
    mismatched_headers = edition.write("header_check", header_check).filter(
        ~col("header_ok")
    )
    if not delivery.by_header and (example := mismatched_headers.first()):
        _LOG.warning(
            "%s was read by position despite its header %r; see header_check.",
            *example[1:3],
        )


def read_sales_csv(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Parse every data line of the delivered sales files into a typed row, with any error in ``problem``."""
    return (
        Delivery.of(spark, dataset)
        .records(SALES)
        .select("file_name", *SALES.columns, "problem")
    )


def classify_records(
    records: DataFrame, table: Table, read_parent: Callable[[Table], DataFrame]
) -> DataFrame:
    """Assign each parsed record the first ``outcome`` that applies, in the following order.

    ``malformed``; ``missing_key``; ``bad_value`` (unparseable or too long); ``unknown_parent`` (a non-null foreign
    key with no match in the rows from ``read_parent``); ``duplicate_key`` (a later valid line has the same key);
    ``loaded``.
    """
    hot_keys = {
        owner.key: find_hot_keys(records, owner.key) if owner.is_fact else []
        for owner in (table, *table.parents)
    }
    problem = col("problem")
    outcome = col("outcome")
    parse_error = when(problem.isin("malformed", "missing_key"), problem).when(
        problem.isNotNull(), "bad_value"
    )
    classified = records.withColumn("outcome", parse_error)
    for parent in table.parents:
        parent_keys = read_parent(parent).select(parent.key, lit(True).alias("found"))
        is_orphan = col(parent.key).isNotNull() & col("found").isNull()
        classified = (
            lookup_join(
                classified, parent_keys, parent.key, "left", hot_keys[parent.key]
            )
            .withColumn("outcome", coalesce(outcome, when(is_orphan, "unknown_parent")))
            .drop("found")
        )
    dedup_input = classified.withColumn(
        "contested_key", when(outcome.isNull(), col(table.key))
    )
    final_outcome = coalesce(
        outcome, when(col("is_last"), "loaded").otherwise("duplicate_key")
    )
    return mark_last(
        dedup_input, "contested_key", LINE_ORDER, hot_keys[table.key]
    ).select(*LINE_COLUMNS, *table.columns, final_outcome.alias("outcome"))


def load_star_schema(
    spark: SparkSession,
    dataset: Dataset,
    output_dir: str | None = None,
    *,
    by_header: bool = False,
) -> DataFrame:
    """Load the five tables in dependency order, enforcing types, lengths, primary keys and foreign keys.

    Publishes the tables, ``header_check``, ``rejected_lines`` and ``line_outcomes``. Returns ``line_outcomes``: the
    line count per table and outcome. Any report can use the output folder as its source. Sales are bucketed by id,
    so reports do not have to shuffle them. Fields are mapped by position unless ``by_header`` is set.
    """
    delivery = Delivery.of(spark, dataset, by_header)
    is_loaded = col("outcome") == "loaded"
    load_futures: dict[Table, Future[DataFrame]] = {}

    def read_parent(parent: Table) -> DataFrame:
        load_futures[parent].result()
        return edition.read(parent.name)

    def load_table(table: Table) -> DataFrame:
        records = classify_records(parse_futures[table].result(), table, read_parent)
        records = caches.enter_context(
            cached(records.withColumn("line_text", when(~is_loaded, col("line_text"))))
        )
        publish_table(edition, table, records.filter(is_loaded).select(table.columns))
        return records.select(
            lit(table.name).alias("table_name"), *LINE_COLUMNS, "outcome"
        )

    with job_scope(spark), OutputFolder(
        spark, output_dir
    ).publish() as edition, ExitStack() as caches:
        # Process all tables concurrently; each load blocks on a parent table only when it needs that table's keys.
        with JobPool(spark, 2 * len(TABLES)) as pool:
            parse_futures = {
                table: pool.submit(delivery.stored_records, table) for table in TABLES
            }
            for table in TABLES:
                load_futures[table] = pool.submit(load_table, table)
            for parse_future in parse_futures.values():
                parse_future.result()
            publish_header_check(edition, delivery)
        lines = union_by_name(
            load_future.result() for load_future in load_futures.values()
        )
        counts = lines.groupBy("table_name", "outcome").agg(
            count("*").alias("line_count")
        )
        edition.write_all(
            {"rejected_lines": lines.filter(~is_loaded), "line_outcomes": counts}
        )
    return edition.read("line_outcomes")

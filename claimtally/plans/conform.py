"""Conform delivered files to the declared schema, regardless of column order and header formatting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    col,
    concat_ws,
    count,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    nullifzero,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DateType

from claimtally.concurrency import JobPool
from claimtally.defaults import AS_OF
from claimtally.functions.csv_fields import parse_value, format_field
from claimtally.operators.totals import union_by_name
from claimtally.schema import TABLES, Field, Table
from claimtally.sources.deliveries import LINE_COLUMNS, LINE_ORDER, Dataset, Delivery
from claimtally.sources.editions import OutputFolder
from claimtally.sources.storage import job_scope, materialise

_COUNT_COLUMNS = [
    "records",
    "filled_values",
    "distinct_values",
    "bad_values",
    "future_dates",
]


def _conform_lines(files: DataFrame, records: DataFrame, table: Table) -> DataFrame:
    """Format records as CSV lines with the declared header. File names and line numbers preserve record order."""
    headers = files.select(
        "file_name", lit(1).cast("long"), lit(",".join(table.columns))
    )
    line = concat_ws(
        ",", *[format_field(col(f"{name}_text")) for name in table.columns]
    )
    return records.select(*LINE_ORDER, line.alias("line_text")).union(headers)


def _compare_headers(files: DataFrame, table: Table) -> DataFrame:
    expected = lit(table.columns)
    actual = col("names")
    positions = col("places")
    duplicates = F.filter(
        actual, lambda name, index: array_position(actual, name) <= index
    )
    return files.select(
        "file_name",
        array_except(expected, actual).alias("missing_names"),
        array_except(actual, expected).alias("unknown_names"),
        array_distinct(duplicates).alias("repeated_names"),
        F.filter(expected, lambda _, index: ~positions[index].isin(0, index + 1)).alias(
            "moved_names"
        ),
    )


def _profile_columns(
    files: DataFrame, records: DataFrame, table: Table, as_of: date
) -> DataFrame:
    def validate_field(field: Field) -> Column:
        text = col(f"{field.name}_text")
        value = parse_value(text, field.dtype)
        is_invalid = (
            length(text) > field.max_length
            if field.max_length
            else text.isNotNull() & value.isNull()
        )
        is_future = value > as_of if isinstance(field.dtype, DateType) else lit(False)
        name = lit(field.name).alias("column_name")
        return struct(
            name, text.alias("text"), is_invalid.alias("bad"), is_future.alias("future")
        )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    unpivoted = records.select(
        "file_name", inline(array(*map(validate_field, table.fields)))
    )
    invalid_count = count_where(col("bad"))
    future_count = count_where(col("future"))
    metrics = (
        F.sum("count"),
        count_where(isnotnull("text")),
        count("text"),
        invalid_count,
        future_count,
    )
    per_column = (
        unpivoted.groupBy(unpivoted.columns).count().groupBy("file_name", "column_name")
    )
    counts = per_column.agg(
        *[metric.alias(name) for metric, name in zip(metrics, _COUNT_COLUMNS)]
    )
    positions = explode(
        map_from_arrays(lit(table.columns), transform("places", nullifzero))
    )
    columns = files.select(
        "file_name", positions.alias("column_name", "source_position")
    )
    return columns.join(counts, ["file_name", "column_name"], "left").fillna(
        0, _COUNT_COLUMNS
    )


def conform_deliveries(
    spark: SparkSession,
    dataset: Dataset,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Read files by header name, rewrite them to match the declared schema, and profile each file's columns.

    The output folder is a valid delivery for any load job. It also contains ``malformed_lines`` (lines that do not
    match their file's header) and ``header_findings``. Returns ``column_profile``: each declared column's source
    position and its counts of non-null, distinct and invalid (unparseable or too long) values, and of dates after
    ``as_of``.
    """
    delivery = Delivery.of(spark, dataset, by_header=True)
    tables = [table for table in TABLES if delivery.includes(table)]
    if not tables:
        raise FileNotFoundError(f"There are no delivered files in {dataset}")

    def conform_table(table: Table) -> dict[str, DataFrame]:
        files = delivery.files(table)
        lines = materialise(delivery.texts(table), table.name)
        records = lines.filter(~col("malformed"))
        edition.write(table.delivery_name, _conform_lines(files, records, table))
        reports = {
            "malformed_lines": lines.filter("malformed").select(LINE_COLUMNS),
            "header_findings": _compare_headers(files, table),
            "column_profile": _profile_columns(files, records, table, as_of),
        }
        source_table = lit(table.delivery_name).alias("source_table")
        return {name: df.select(source_table, "*") for name, df in reports.items()}

    with job_scope(spark), OutputFolder(spark, output_dir).publish(
        as_of=as_of.isoformat()
    ) as edition:
        with JobPool(spark) as pool:
            results = list(pool.map(conform_table, tables))
        edition.write_all(
            {
                name: union_by_name(reports[name] for reports in results)
                for name in results[0]
            }
        )
    return edition.read("column_profile")

"""Read delivered CSV files as numbered lines and as typed records.

A dataset folder stores each table's delivery in one of two formats, shown here for sales:

* raw files: ``sales.csv``, ``sales_<anything>.csv`` or ``sales/<anything>.csv``, each
  optionally compressed as ``.csv.gz`` or ``.csv.bz2``;
* a line archive, ``sales_csv.parquet``, with one row per line: ``file_name``, ``line_no``, ``line_text``.

A folder with both formats for one table is rejected, since the archive may or may not contain those files.

Line 1 of a file is its header, and no record spans lines. File names are unique within a delivery and
sort chronologically, so ``(file_name, line_no)`` orders all lines from oldest to newest.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from claimtally.functions.csv_fields import (
    field_text,
    parse_header,
    parse_value,
    split_fields,
)
from claimtally.schema import TABLES, Table
from claimtally.session import temporary_defaults
from claimtally.sources import storage
from claimtally.sources.editions import OutputFolder
from claimtally.sources.tables import file_stream_reader, stream_parquet

LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)
LINE_COLUMNS = LINE_SCHEMA.names
LINE_ORDER = ["file_name", "line_no"]

# Without this, Spark looks for a streaming sink log at the glob path and logs a stack trace for the missing folder.
_IGNORE_SINK_METADATA_SETTINGS = {
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"
}


class Delivery:
    """Reader for the delivered files in a dataset folder, or the line archives that a job has published there.

    Fields are mapped to columns by position or, with ``by_header``, by the first matching header name. In that
    case, a column missing from a file's header is null.
    """

    def __init__(self, spark: SparkSession, folder: str, by_header: bool = False):
        self._spark = spark
        self._folder = os.fspath(folder).rstrip("/")
        self.by_header = by_header
        self._published = OutputFolder(spark, self._folder).current()
        self._kept: dict[tuple, DataFrame] = {}

    @classmethod
    def of(
        cls, spark: SparkSession, dataset: Dataset, by_header: bool = False
    ) -> Delivery:
        if not isinstance(dataset, cls):
            return cls(spark, dataset, by_header)
        return (
            cls(spark, dataset._folder, by_header)
            if by_header and not dataset.by_header
            else dataset
        )

    def includes(self, table: Table) -> bool:
        """Return whether the delivery has CSV files or a line archive for a table."""
        return self._is_archived(table) or bool(
            storage.list_matching(self._spark, self._file_pattern(table))
        )

    def lines(self, table: Table) -> DataFrame:
        """Return all lines delivered for a table, including headers and empty lines."""
        return self._once("lines", table, self._read_lines)

    def files(self, table: Table) -> DataFrame:
        """Return each file's header ``names`` and the table's 1-based column positions (``places``, 0 if missing)."""

        def read_headers(table: Table) -> DataFrame:
            header = F.max(when(col("line_no") == 1, col("line_text")))
            lines = self.with_empty_files(self.lines(table), table)
            headers_df = lines.groupBy("file_name").agg(
                parse_header(header).alias("names")
            )
            positions = array(
                *[
                    array_position("names", column).cast("int")
                    for column in table.columns
                ]
            )
            return storage.materialise(
                headers_df.withColumn("places", positions), f"{table.name}-files"
            )

        return self._once("files", table, read_headers)

    def texts(self, table: Table) -> DataFrame:
        """Return a table's data lines, split into string fields by :func:`split_records`."""
        return split_records(self._with_layout(table), table)

    def records(self, table: Table) -> DataFrame:
        """Return a table's data lines, parsed into typed records by :func:`parse_records`."""
        return parse_records(self._with_layout(table), table)

    def stored_records(self, table: Table) -> DataFrame:
        """Return :meth:`records`, materialised once and reused by all steps of a job."""
        return self._once(
            "records",
            table,
            lambda table: storage.materialise(self.records(table), table.name),
        )

    def with_empty_files(self, lines: DataFrame, table: Table) -> DataFrame:
        """Add a placeholder row with only ``file_name`` set for each zero-byte file, since it has no lines."""
        files = storage.list_matching(self._spark, self._file_pattern(table))
        empty_files = [(file.name,) for file in files if not file.size]
        if not empty_files:
            return lines
        return lines.unionByName(
            self._spark.createDataFrame(empty_files, "file_name string"),
            allowMissingColumns=True,
        )

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Stream the lines of incoming files. Pass each micro-batch through :func:`number_batch_lines`."""
        if self._is_archived(table):
            return stream_parquet(
                self._spark, self._archive(table), LINE_SCHEMA, files_per_batch
            )
        return _with_file_metadata(
            file_stream_reader(self._spark, files_per_batch).text(
                self._file_pattern(table)
            )
        )

    def fingerprint(self) -> str:
        """Hash the names, sizes and modification times of all delivered files, for change detection."""
        listings = [
            storage.list_matching(self._spark, pattern)
            for table in TABLES
            for pattern in (
                self._file_pattern(table),
                self._archive(table),
                f"{self._archive(table)}/*",
            )
        ]
        return hashlib.sha256(repr(listings).encode()).hexdigest()

    def _once(
        self, kind: str, table: Table, build_df: Callable[[Table], DataFrame]
    ) -> DataFrame:
        cache_key = (kind, table.name, storage.current_job_id())
        if cache_key not in self._kept:
            self._kept[cache_key] = build_df(table)
        return self._kept[cache_key]

    def _with_layout(self, table: Table) -> DataFrame:
        lines = self.lines(table)
        return lines.join(self.files(table), "file_name") if self.by_header else lines

    def _read_lines(self, table: Table) -> DataFrame:
        if self._is_archived(table):
            return self._spark.read.schema(LINE_SCHEMA).parquet(self._archive(table))
        with temporary_defaults(self._spark, _IGNORE_SINK_METADATA_SETTINGS):
            text_df = _with_read_position(
                _with_file_metadata(self._spark.read.text(self._file_pattern(table)))
            )
        # Materialise first: line numbering takes two passes, which must see the same file splits.
        return _number_lines(storage.materialise(text_df, f"{table.name}-lines"))

    def _archive(self, table: Table) -> str:
        if table.delivery_name in self._published.table_names:
            return self._published.folders(table.delivery_name)[0]
        return f"{self._folder}/{table.delivery_name}.parquet"

    def _is_archived(self, table: Table) -> bool:
        archive_exists = storage.exists(self._spark, self._archive(table))
        if archive_exists and storage.list_matching(
            self._spark, self._file_pattern(table)
        ):
            raise ValueError(
                f"{self._folder} holds both CSV files and a line archive of {table.name}. Keep one."
            )
        return archive_exists

    def _file_pattern(self, table: Table) -> str:
        name_patterns = ",".join(
            f"{stem},{stem}_*,{stem}/*" for stem in table.file_stems
        )
        return f"{self._folder}/{{{name_patterns}}}.{{csv,csv.gz,csv.bz2}}"


Dataset = str | Delivery


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    # Spark percent-encodes file names but leaves "+" as is, which url_decode would turn into a space.
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return text_df.select(
        url_decode(encoded_name).alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line_text"),
    )


def _with_read_position(text_df: DataFrame) -> DataFrame:
    return text_df.withColumn("position", monotonically_increasing_id())


def _number_lines(text_df: DataFrame) -> DataFrame:
    """Number the lines of each file without shuffling the whole file into one partition.

    Positions are consecutive within a file block, so only the per-block line counts are shuffled.
    """
    preceding_blocks_window = (
        Window.partitionBy("file_name")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_line_count = coalesce(
        F.sum("lines").over(preceding_blocks_window), lit(0)
    )
    block_offsets_df = (
        text_df.groupBy("file_name", "block_start")
        .agg(count("*").alias("lines"), F.min("position").alias("first_position"))
        .select(
            "file_name",
            "block_start",
            (preceding_line_count + 1 - col("first_position")).alias("shift"),
        )
    )
    # Materialise the offsets so Spark knows their size and can broadcast them instead of shuffling the lines.
    return text_df.join(
        storage.materialise(block_offsets_df, "blocks"), ["file_name", "block_start"]
    ).select(
        "file_name", (col("position") + col("shift")).alias("line_no"), "line_text"
    )


def number_batch_lines(batch_df: DataFrame) -> DataFrame:
    """Add line numbers to a micro-batch from :meth:`Delivery.stream`, unless it already has them."""
    return (
        batch_df
        if "line_no" in batch_df.columns
        else _number_lines(_with_read_position(batch_df))
    )


def is_data_line() -> Column:
    return (col("line_no") > 1) & (col("line_text") != "")


def is_malformed(fields: Column, table: Table) -> Column:
    """Check for invalid quoting or a field count that does not match the table schema."""
    return ~array_size(fields).eqNullSafe(len(table.fields))


def _first_validation_error(table: Table) -> Column:
    def text_col(name: str) -> Column:
        return col(f"{name}_text")

    too_long = [
        length(text_col(field.name)) > field.max_length
        for field in table.fields
        if field.max_length
    ]
    error = (
        when(col("malformed"), "malformed")
        .when(col(table.key).isNull(), "missing_key")
        .when(reduce(or_, too_long), "too_long")
    )
    for field in table.fields:
        if not isinstance(field.dtype, StringType):
            error_code = (
                "bad_date" if isinstance(field.dtype, DateType) else f"bad_{field.name}"
            )
            error = error.when(
                text_col(field.name).isNotNull() & col(field.name).isNull(), error_code
            )
    return error


def split_records(lines: DataFrame, table: Table) -> DataFrame:
    """Split each data line into ``<column>_text`` fields, keeping the raw line and adding a ``malformed`` flag.

    Fields are null for malformed lines. They are mapped by position, unless ``lines`` has the ``names`` and
    ``places`` columns from :meth:`Delivery.files`.
    """
    fields = col("fields")
    malformed, positions = is_malformed(fields, table), range(len(table.fields))
    if "places" in lines.columns:
        malformed = ~array_size(fields).eqNullSafe(array_size("names"))
        positions = [col("places")[index] - 1 for index in positions]
    # Extract each field once. Doing so on every use would make a generated method too large for the JVM to compile.
    raw_cols = {
        f"{name}_text": get(fields, position)
        for name, position in zip(table.columns, positions)
    }
    text_cols = {
        name: when(~col("malformed"), field_text(col(name))) for name in raw_cols
    }
    split_df = lines.filter(is_data_line()).withColumn(
        "fields", split_fields(col("line_text"))
    )
    return (
        split_df.withColumns({"malformed": malformed, **raw_cols})
        .withColumns(text_cols)
        .select(*LINE_COLUMNS, "malformed", *text_cols)
    )


def parse_records(lines: DataFrame, table: Table) -> DataFrame:
    """Parse each data line into the table's typed columns, keeping the raw line and its first validation error.

    The ``problem`` column is ``malformed`` (all values are then null), ``missing_key``, ``too_long``, ``bad_date``,
    ``bad_quantity`` or ``bad_price`` (that value is then null); it is null for a valid line.
    """
    typed_cols = {
        field.name: parse_value(col(f"{field.name}_text"), field.dtype)
        for field in table.fields
    }
    record = struct(*table.columns, _first_validation_error(table).alias("problem"))
    # The inline generator blocks predicate pushdown, which would otherwise parse each line many times.
    return (
        split_records(lines, table)
        .withColumns(typed_cols)
        .select(*LINE_COLUMNS, inline(array(record)))
    )


def valid_records(records_df: DataFrame) -> DataFrame:
    """Return the typed records that passed validation, with their file name and line number."""
    return records_df.filter(col("problem").isNull()).drop("line_text", "problem")


def invalid_lines(records_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their ``problem``."""
    return records_df.filter(col("problem").isNotNull()).select(
        *LINE_COLUMNS, "problem"
    )

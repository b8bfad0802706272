"""Read typed tables from ``<folder>/<table>.parquet``, a single file or an optionally partitioned folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from claimtally.schema import Table
from claimtally.sources.storage import is_folder


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return (
        spark.read.schema(table.struct)
        .parquet(f"{folder}/{table.name}.parquet")
        .select(table.columns)
    )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader for incoming files.

    By default Spark ignores files that are a week older than the newest one it has seen. A late-arriving file
    may keep its original timestamp, so ``maxFileAge`` is effectively disabled.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None
) -> DataFrame:
    """Read a Parquet file or folder as a stream.

    Partition discovery only works with a non-glob path, which Spark expects to be an existing folder. Any other
    path is turned into a glob with braces, so it can match a single file or a path that does not exist yet.
    """
    if not is_folder(spark, path):
        folder, _, name = path.rpartition("/")
        path = f"{folder}/{{{name}}}"
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(path)
        .select(schema.names)
    )


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up new files as they are added."""
    return stream_parquet(
        spark, f"{folder}/{table.name}.parquet", table.struct, files_per_batch
    )

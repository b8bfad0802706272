"""Readers for the tables in a corpus folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

_FOLDS = 5


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``source`` and any other columns."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels table: ``doc_id`` and ``quality`` (1 is good) for a subset of the documents."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``item_id`` and ``text`` of evaluation items that must be excluded from training."""
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` is in ``fold`` (0 to 4), by the CRC-32 of its string form. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % _FOLDS).eqNullSafe(
        fold
    )

"""Atomic, versioned publishing of a job's tables.

Overwriting a folder in place deletes the old table before the new one exists. Instead, each run writes
plain Parquet or CSV into a new numbered folder, an *edition*, and then writes a small commit marker::

    output/000001/<table>/part-...
    output/000001/_edition.json

The marker lists the folders that make up each current table. Readers use the latest marker, so they
never see a partial run, and a rerun replaces earlier results without deleting any files. An output
folder supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimtally.concurrency import JobPool
from claimtally.session import temporary_defaults
from claimtally.sources import storage

_MARKER = "_edition.json"

# Number of appended folders in a tier that triggers compaction into one folder of the next tier.
_FOLDERS_PER_TIER = 4

# Standard CSV that round-trips: quotes are doubled, whitespace is preserved, and empty strings differ from null.
WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {"header": True, "escape": '"', "multiLine": True, "nullValue": "\0"},
}


def use_sorted_buckets(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which joins use each bucket's existing sort order instead of re-sorting.

    Spark still sorts a table that has several files in a bucket.
    """
    return temporary_defaults(
        spark, {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}
    )


@dataclass(frozen=True)
class _StoredTable:
    """Table metadata stored in the commit marker.

    ``parts`` maps a label to a folder, relative to the output folder. The label is a partition value, or an
    edition number followed by one ``+`` per compaction tier.
    ``bucketing`` holds the ``column`` and the number of ``buckets`` of a bucketed table.
    """

    file_format: str
    schema: dict[str, Any]
    parts: dict[str, str]
    bucketing: dict[str, Any] | None = None


class Edition:
    """A snapshot of an output folder's tables after one run, with the run's metadata in ``note``."""

    def __init__(
        self,
        folder: OutputFolder,
        number: int,
        tables: dict[str, _StoredTable],
        note: dict[str, Any],
    ):
        self._spark = folder.spark
        self._root = folder.path
        self._tables = tables
        self.number = number
        self.note = note

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def path(self, name: str) -> str:
        """Return the path of ``name`` within this edition's folder."""
        return f"{self._root}/{self._relative(name)}"

    def folders(
        self, name: str, only: Callable[[str], bool] | None = None
    ) -> list[str]:
        """Return a table's folders, optionally filtered by the ``only`` predicate on partition values."""
        if name not in self._tables:
            raise FileNotFoundError(
                f"No finished run has written {name!r} to {self._root}"
            )
        parts = self._tables[name].parts
        return [
            f"{self._root}/{part}"
            for label, part in parts.items()
            if only is None or only(label)
        ]

    def read(self, name: str, only: Callable[[str], bool] | None = None) -> DataFrame:
        """Read a table, optionally filtered by the ``only`` predicate on partition values."""
        folders = self.folders(name, only)
        table = self._tables[name]
        schema = StructType.fromJson(table.schema)
        if not folders:
            return self._no_rows(schema)
        if table.bucketing:
            part_dfs = (
                self._read_bucketed(folder, schema, table.bucketing)
                for folder in folders
            )
            return reduce(lambda acc, df: acc.union(df), part_dfs)
        reader = self._spark.read.format(table.file_format).options(
            **_READ_OPTIONS[table.file_format]
        )
        return reader.schema(schema).load(folders)

    def read_parts(self, name: str) -> dict[str, DataFrame]:
        """Return one DataFrame per table folder, keyed by label, or an empty dict if the table does not exist.

        Bucketing applies within each folder.
        """
        return {label: self.read(name, label.__eq__) for label in self._parts(name)}

    def read_or_empty(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table, or return an empty DataFrame with the given schema if it does not exist."""
        return self.read(name) if name in self._tables else self._no_rows(schema)

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        bucketing: dict[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite a table and return the written rows."""
        self._save(df, self._relative(name), file_format, bucketing)
        parts = {str(self.number): self._relative(name)}
        self._tables[name] = _StoredTable(
            file_format, df.schema.jsonValue(), parts, bucketing
        )
        return self.read(name)

    def write_bucketed(
        self, name: str, df: DataFrame, column: str, num_buckets: int | None = None
    ) -> DataFrame:
        """Overwrite a table, bucketing it by a column so that joins on that column avoid a shuffle.

        ``num_buckets`` defaults to the table's existing bucket count, or else the number of shuffle partitions.
        """
        bucketing = (
            self._tables[name].bucketing if name in self._tables else None
        ) or {}
        num_buckets = (
            num_buckets
            or bucketing.get("buckets")
            or int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return self.write(
            name, df, "parquet", {"column": column, "buckets": num_buckets}
        )

    def append(
        self, name: str, df: DataFrame, bucket_by: str | None = None
    ) -> DataFrame:
        """Append rows to a table in a new folder and return the appended rows.

        Tiered compaction keeps the folder count and write amplification logarithmic in the number of
        appends: a year of five-minute batches leaves at most 27 folders.
        """
        existing_parts = self._parts(name)
        appended_df = (
            self.write_bucketed(name, df, bucket_by)
            if bucket_by
            else self.write(name, df)
        )
        self._tables[name].parts.update(existing_parts)
        to_compact, tier = [str(self.number)], 0
        while (
            len(
                tier_labels := [
                    label for label in existing_parts if label.count("+") == tier
                ]
            )
            >= _FOLDERS_PER_TIER - 1
        ):
            to_compact, tier = to_compact + tier_labels, tier + 1
        if tier:
            self.rewrite_parts(
                name,
                to_compact,
                self.read(name, to_compact.__contains__),
                f"{self.number}{'+' * tier}",
            )
        return appended_df

    def rewrite_parts(
        self, name: str, labels: list[str], df: DataFrame, new_label: str
    ) -> None:
        """Replace the table folders identified by ``labels`` with a single folder containing ``df``."""
        table = self._tables[name]
        rel_path = self._relative(f"{name}.{new_label.replace('+', 'm')}")
        self._save(
            df if table.bucketing else df.hint("rebalance"),
            rel_path,
            table.file_format,
            table.bucketing,
        )
        parts = {
            label: part for label, part in table.parts.items() if label not in labels
        }
        self._tables[name] = replace(table, parts=parts | {new_label: rel_path})

    def write_partitions(
        self,
        name: str,
        df: DataFrame,
        column: str,
        keep: Callable[[str], bool] | None = None,
    ) -> None:
        """Overwrite a partitioned table, retaining existing partitions whose value matches the ``keep`` predicate.

        The partition column must hold plain string labels, which name the folders and are not read back.
        """
        df.write.partitionBy(column).parquet(self.path(name))
        parts = {
            label: part
            for label, part in self._parts(name).items()
            if keep and keep(label)
        }
        for entry in storage.list_matching(
            self._spark, f"{self.path(name)}/{column}=*"
        ):
            parts[entry.name.partition("=")[2]] = f"{self._relative(name)}/{entry.name}"
        self._tables[name] = _StoredTable(
            "parquet", df.drop(column).schema.jsonValue(), parts
        )

    def write_all(
        self,
        overwrite: Mapping[str, DataFrame] | None = None,
        *,
        append: Mapping[str, DataFrame] | None = None,
    ) -> dict[str, DataFrame]:
        """Write independent tables as concurrent Spark jobs and return the written rows by table name."""
        with JobPool(self._spark) as pool:
            futures = {
                name: pool.submit(self.write, name, df)
                for name, df in (overwrite or {}).items()
            }
            futures |= {
                name: pool.submit(self.append, name, df)
                for name, df in (append or {}).items()
            }
        return {name: future.result() for name, future in futures.items()}

    def _save(
        self,
        df: DataFrame,
        rel_path: str,
        file_format: str,
        bucketing: dict[str, Any] | None,
    ) -> None:
        path = f"{self._root}/{rel_path}"
        if not bucketing:
            df.write.format(file_format).options(**WRITE_OPTIONS[file_format]).save(
                path
            )
            return
        column = bucketing["column"]
        num_buckets = bucketing["buckets"]
        writer = (
            df.repartition(num_buckets, column)
            .write.format(file_format)
            .bucketBy(num_buckets, column)
            .sortBy(column)
        )
        with self._catalog_entry() as temp_table:
            writer.saveAsTable(temp_table, path=storage.qualify_path(self._spark, path))

    def _read_bucketed(
        self, folder: str, schema: StructType, bucketing: dict[str, Any]
    ) -> DataFrame:
        column = bucketing["column"]
        num_buckets = bucketing["buckets"]
        with self._catalog_entry() as temp_table:
            self._spark.sql(
                f"CREATE TABLE {temp_table} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {num_buckets} BUCKETS LOCATION :folder",
                {"folder": storage.qualify_path(self._spark, folder)},
            )
            return self._spark.table(temp_table)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from a catalog. The table is external, so dropping it keeps its files.
        """
        temp_table = f"claimtally_{uuid.uuid4().hex}"
        try:
            yield temp_table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {temp_table}")

    def _no_rows(self, schema: StructType | str) -> DataFrame:
        # limit(0) tells the optimiser that the DataFrame is empty, so it can eliminate joins with it.
        return self._spark.createDataFrame([], schema).limit(0)

    def _relative(self, name: str) -> str:
        return f"{self.number:06d}/{name}"

    def _parts(self, name: str) -> dict[str, str]:
        return self._tables[name].parts if name in self._tables else {}


class OutputFolder:
    """A folder of editions. Without a path, a new one under ``spark.checkpoint.dir`` is used."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            str(path).rstrip("/") if path else storage.new_work_folder(spark, "output")
        )
        self._seen: list[int] = []

    def child(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, f"{self.path}/{name}")

    def current(self) -> Edition:
        """Return the latest committed edition, or an empty edition numbered 0 if there is none."""
        for number in reversed(self._numbers()):
            marker_path = f"{self.path}/{number:06d}/{_MARKER}"
            if storage.exists(self.spark, marker_path):
                marker = json.loads(storage.read_text(self.spark, marker_path))
                tables = {
                    name: _StoredTable(**table)
                    for name, table in marker["tables"].items()
                }
                return Edition(self, number, tables, marker["note"])
        return Edition(self, 0, {}, {})

    def read(self, name: str, only: Callable[[str], bool] | None = None) -> DataFrame:
        """Read the current version of a table, optionally filtered by the ``only`` predicate on partition values."""
        return self.current().read(name, only)

    @contextmanager
    def publish(self, **note: Any) -> Iterator[Edition]:
        """Yield the next edition, and commit it only if the block exits without an error.

        Tables and ``note`` entries that the block does not set carry over from the current edition.
        """
        current = self.current()
        tables = dict(current._tables)
        edition = Edition(
            self, max(self._numbers(), default=0) + 1, tables, current.note | note
        )
        yield edition
        marker = {
            "note": edition.note,
            "tables": {name: asdict(table) for name, table in tables.items()},
        }
        storage.create_text(self.spark, edition.path(_MARKER), json.dumps(marker))

    def unused_paths(self) -> list[str]:
        """Return the unreferenced table and marker paths of earlier editions, for a retention job to expire."""
        current = self.current()
        in_use = {
            tuple(part.split("/")[:2])
            for table in current._tables.values()
            for part in table.parts.values()
        }
        candidates = [
            (f"{number:06d}", entry.name)
            for number in self._numbers()
            if number < current.number
            for entry in storage.list_matching(
                self.spark, f"{self.path}/{number:06d}/[!.]*"
            )
        ]
        return [
            "/".join([self.path, *segments])
            for segments in candidates
            if segments not in in_use
        ]

    def _numbers(self) -> list[int]:
        """Return all edition numbers in ascending order, including uncommitted ones.

        A stream adds an edition per micro-batch, so the folder listing is cached and extended incrementally.
        """
        if not self._seen:
            entries = storage.list_matching(self.spark, f"{self.path}/{'[0-9]' * 6}*")
            self._seen = sorted(
                int(entry.name) for entry in entries if entry.name.isdigit()
            )
        while self._seen and storage.exists(
            self.spark, f"{self.path}/{self._seen[-1] + 1:06d}"
        ):
            self._seen.append(self._seen[-1] + 1)
        return self._seen

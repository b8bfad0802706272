"""Utilities for file operations and shared work folders on any file system Spark is configured for."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from claimtally.session import temporary_defaults

# Without this, a cached DataFrame keeps all its shuffle partitions, however few rows it has.
_COALESCE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


class FileEntry(NamedTuple):
    """A file or folder in a listing."""

    name: str
    size: int
    modified: int


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. A catalog would resolve a relative path against its warehouse directory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def list_matching(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the files and folders that match a glob pattern, sorted by name."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or []
    return sorted(
        FileEntry(s.getPath().getName(), s.getLen(), s.getModificationTime())
        for s in statuses
    )


def fingerprint(*frames: DataFrame) -> str:
    """Hash the paths, sizes and modification times of the DataFrames' input files, for change detection."""
    spark = frames[0].sparkSession
    hasher = hashlib.sha256()
    for file in sorted(file for frame in frames for file in frame.inputFiles()):
        file_system, hadoop_path = _get_fs_and_path(spark, unquote(file))
        status = file_system.getFileStatus(hadoop_path)
        hasher.update(
            f"{file} {status.getLen()} {status.getModificationTime()}\n".encode()
        )
    return hasher.hexdigest()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    file_system, target_path = _get_fs_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(path)


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Atomically replace the target file with a copy of the source, so readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_system, target_path = _get_fs_and_path(spark, qualify_path(spark, target))
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    delete_source = False
    hadoop.FileUtil.copy(
        *_get_fs_and_path(spark, source),
        file_system,
        temp_path,
        delete_source,
        hadoop_conf,
    )
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(target_path.toUri(), hadoop_conf).rename(
        temp_path, target_path, rename_options
    )


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``, which every executor can reach."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that the whole cluster shares."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="claimtally-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/claimtally/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary work folder and delete it on exit."""
    path = new_work_folder(spark, purpose)
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def job_scope(spark: SparkSession) -> Iterator[None]:
    """Open a job scope. Data materialised within it is deleted when the outermost scope exits."""
    if _job_folder.get():
        yield
        return
    with scratch_folder(spark, "job") as folder:
        token = _job_folder.set(folder)
        try:
            yield
        finally:
            _job_folder.reset(token)


def current_job_id() -> str | None:
    """Return the ID of the current :func:`job_scope`, if any, for use in cache keys of materialised DataFrames."""
    return _job_folder.get()


def new_intermediate_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new work folder path. It is cleaned up with the current :func:`job_scope`, or never if there is none."""
    job_folder = current_job_id()
    return (
        f"{job_folder}/{purpose}-{uuid.uuid4().hex}"
        if job_folder
        else new_work_folder(spark, purpose)
    )


def materialise(
    frame: DataFrame, purpose: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to a work folder and read it back, so it is computed once and survives executor loss.

    The result is read with ``spark``, which defaults to the DataFrame's own session.
    """
    spark = spark or frame.sparkSession
    path = new_intermediate_folder(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialise_partitioned(
    frame: DataFrame, purpose: str, *partition_cols: str
) -> DataFrame:
    """Like :func:`materialise`, but partition by the given columns to enable partition pruning."""
    spark = frame.sparkSession
    path = new_intermediate_folder(spark, purpose)
    frame.write.partitionBy(*partition_cols).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Spark recomputes any lost partitions."""
    with temporary_defaults(frame.sparkSession, _COALESCE_CACHE_SETTINGS):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()

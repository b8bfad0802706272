"""Run streaming queries with exactly-once semantics for each micro-batch."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from claimtally.session import temporary_defaults
from claimtally.sources.editions import Edition, OutputFolder
from claimtally.sources.storage import job_scope, materialise, read_text

# State that tracks every id outgrows the heap, so use RocksDB with changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A task holds all rows of its file split while deduplicating them. A default-sized split has over ten million sales.
_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "8m"}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a file stream.

    Without an ``interval`` the query processes all available files and stops. With one, such as ``"5 minutes"``,
    it polls for new files until it is stopped.
    """

    files_per_batch: int | None = 1_000
    interval: str | None = None


def current_batch_id(spark: SparkSession) -> Column:
    """Return the current micro-batch id. Unlike the batch timestamp, it always increases and is stable on replay.

    Spark exposes it only to tasks, so a scalar subquery reads it once per batch. No data rows pass through Python.
    """

    def read_batch_id(placeholder: pa.Array) -> pa.Array:
        return pa.repeat(
            int(TaskContext.get().getLocalProperty("streaming.sql.batchId")),
            len(placeholder),
        )

    return (
        spark.range(1, numPartitions=1)
        .select(arrow_udf(read_batch_id, "long")("id"))
        .scalar()
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Run the result in update mode.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to one task. An aggregate combines duplicates
    before the shuffle, and a row is new exactly when its first and latest batch ids are equal.
    """
    with_batch_id = stream.withColumn("batch", current_batch_id(stream.sparkSession))
    is_new = F.min("batch") == F.max("batch")
    return (
        with_batch_id.groupBy(*stream.columns)
        .agg(is_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def run_stream(
    stream: DataFrame,
    output: OutputFolder,
    apply_batch: Callable[[DataFrame, Edition], object],
    pace: TriggerConfig,
    output_mode: str = "append",
) -> Edition:
    """Call ``apply_batch`` with each micro-batch and a new edition to write to. Return the last edition.

    Spark replays any batch that it has not committed. Each edition records its batch id, so replays of an
    already published batch are detected and skipped. A batch's work folders are removed
    when it ends.
    """
    checkpoint = f"{output.path}/checkpoint"

    def publish_once(batch: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(read_text(output.spark, f"{checkpoint}/metadata"))["id"]
        published_metadata = output.current().note
        if published_metadata.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"The checkpoint of {output.path} is lost. Start again in a new output folder."
            )
        if batch_id > published_metadata.get("batch_id", -1):
            with output.publish(stream_id=stream_id, batch_id=batch_id) as edition:
                apply_batch(batch, edition)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with job_scope(output.spark):
            # Evaluating a stateful batch is what updates the state store. It must be evaluated fully and exactly once,
            # even on replay, so materialise it and use only that copy.
            publish_once(
                (
                    batch
                    if output_mode == "append"
                    else materialise(batch, "batch", output.spark)
                ),
                batch_id,
            )

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    with temporary_defaults(stream.sparkSession, _STATE_SETTINGS | _SPLIT_SETTINGS):
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return output.current()

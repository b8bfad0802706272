"""Tests that streams match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
import random
import re
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from claimtally import OutputFolder
from claimtally.crosscheck import get_query_sql
from claimtally.schema import SALES, TABLES, WARRANTY
from claimtally.streaming import ingest, matching, monitors
from claimtally.streaming.runner import TriggerConfig
from tests.datasets import (
    read_archived_files,
    combine_sales_and_claims,
    claim,
    product,
    stored_rows,
    make_sales_and_claims,
    write_files,
    write_parquet,
)
from tests.helpers import assert_same_rows, run_duckdb, rows

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

# Each entry is (stream function, Parquet input tables, CSV input tables, one of its output tables).
STREAMS = [
    (ingest.stream_sales_ingest, [], [SALES], "rejected_lines"),
    (ingest.stream_claim_status_upsert, [], [WARRANTY], "rejected_lines"),
    (monitors.stream_quality_monitor, [SALES], [], "store_quality"),
    (monitors.stream_store_monthly_units, [SALES], [], "store_months"),
    (monitors.stream_product_risk_watch, [WARRANTY], [], "watch_list"),
    (matching.stream_claim_sale_match, [SALES, WARRANTY], [], "matched_claims"),
    (matching.stream_experience_refresh, [SALES, WARRANTY], [], "monthly_experience"),
]


class LandingZone:
    """An input folder that receives a dataset's streamed tables in three batches, newest file first."""

    def __init__(self, folder: Path, source: str, parquet_tables, csv_tables):
        self.path = folder
        self._source = source
        self._typed = parquet_tables
        self._delivered = csv_tables
        for table in TABLES:
            if table not in parquet_tables:
                write_parquet(
                    folder / f"{table.name}.parquet",
                    table.struct,
                    stored_rows(source, table),
                )

    def arrive(self, batch_index: int, *tables) -> None:
        for table in tables or self._typed:
            table_rows = stored_rows(self._source, table)
            random.Random(5).shuffle(table_rows)
            target_path = self.path / f"{table.name}.parquet" / f"{batch_index}.parquet"
            staging_path = target_path.with_name("_uploading")
            write_parquet(staging_path, table.struct, table_rows[batch_index::3])
            backdated_mtime = staging_path.stat().st_mtime - batch_index * 10**8
            os.utime(staging_path, (backdated_mtime, backdated_mtime))
            staging_path.rename(target_path)
        for table in self._delivered:
            name, lines = sorted(read_archived_files(self._source, table).items())[
                -1 - batch_index
            ]
            write_files(self.path, {name: lines})


def test_older_records_do_not_overwrite_newer_ones_after_compaction(
    spark, awkward, tmp_path
):
    landing = LandingZone(tmp_path / "in", awkward, [], [WARRANTY])
    output = OutputFolder(spark, tmp_path / "out")
    for batch_index, expected_folder_count in enumerate([2, 1, 2]):
        landing.arrive(batch_index)
        ingest.stream_claim_status_upsert(
            spark, awkward, output.path, dataset=str(landing.path), compact_after=2
        )
        assert len(output.current().folders("claim_versions")) == expected_folder_count
    expected = run_duckdb(awkward, get_query_sql(ingest.stream_claim_status_upsert))
    assert_same_rows(ingest.current_claims(spark, output.path), expected)


def test_product_is_removed_from_watch_list_when_other_claim_rates_rise(
    spark, dataset, tmp_path
):
    p1_data = make_sales_and_claims(100, 0)
    p2_data = make_sales_and_claims(100, 0, product_id="P2")
    source = dataset(
        products=[product(), product("P2")],
        **combine_sales_and_claims(p1_data, p2_data),
    )
    landing = LandingZone(tmp_path / "in", source, [WARRANTY], [])
    for batch_index, (product_data, expected) in enumerate(
        [(p1_data, [("P1",)]), (p2_data, []), (p2_data, [("P2",)])]
    ):
        write_parquet(
            landing.path / "warranty.parquet" / f"{batch_index}.parquet",
            WARRANTY.struct,
            [claim(product_data[0][0][0])],
        )
        watch_list = monitors.stream_product_risk_watch(
            spark, str(landing.path), str(tmp_path / "out")
        )
        assert rows(watch_list, "product_id") == expected


def test_stream_with_trigger_interval_runs_until_stopped(spark, awkward, tmp_path):
    landing = LandingZone(tmp_path / "in", awkward, [SALES], [])
    stream = monitors.stream_store_monthly_units
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream,
            spark,
            awkward,
            arrivals=str(landing.path),
            pace=TriggerConfig(interval="1 second"),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for batch_index in range(3):
                landing.arrive(batch_index)
                query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(future.result(), run_duckdb(awkward, get_query_sql(stream)))


def test_stream_fails_when_existing_output_has_no_checkpoint(spark, small, tmp_path):
    monitors.stream_store_monthly_units(spark, small, str(tmp_path / "out"))
    shutil.copytree(
        tmp_path / "out",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    with pytest.raises(Exception, match="checkpoint of .* is lost"):
        monitors.stream_store_monthly_units(spark, small, str(tmp_path / "restored"))


def test_stream_restores_session_config_and_leaves_no_active_queries(spark, small):
    original_conf = spark.conf.getAll
    monitors.stream_quality_monitor(spark, small)
    assert spark.conf.getAll == original_conf and not spark.streams.active

"""Check that incremental batches do not shuffle stored history or let it accumulate without compaction."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from claimtally import OutputFolder
from claimtally.crosscheck import get_query_sql
from claimtally.operators.history import (
    read_by_keys,
    filter_new_records,
    delete_by_keys,
)
from claimtally.plans.incremental import (
    ExperienceLedger,
    incremental_experience_refresh,
)
from claimtally.schema import SALES, WARRANTY
from claimtally.sources import storage
from claimtally.sources.tables import stream_table
from claimtally.streaming import ingest, matching, monitors
from claimtally.streaming.runner import TriggerConfig, run_stream
from tests.datasets import (
    combine_sales_and_claims,
    claim,
    day,
    header,
    sale,
    make_sales_and_claims,
    write_files,
    write_parquet,
)
from tests.helpers import (
    assert_same_rows,
    run_duckdb,
    physical_plan,
    rows,
    shuffled_scans,
    sorted_rows,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def list_work_folders(spark) -> set[Path]:
    return set(
        Path(urlparse(storage.new_work_folder(spark, "any")).path).parent.glob("*")
    )


def test_fifty_appends_are_compacted_into_five_folders(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    for i in range(50):
        with output.publish() as edition:
            edition.append("log", spark.range(i, i + 1, 1, 1))
    assert len(output.current().folders("log")) == 5
    assert sorted_rows(output.read("log")) == [(i,) for i in range(50)]
    written_folders = {str(folder) for folder in tmp_path.glob("*/log*")}
    assert written_folders - set(output.unused_paths()) == set(
        output.current().folders("log")
    )


def test_join_with_bucketed_history_shuffles_only_the_batch(
    spark, tmp_path, as_on_a_cluster
):
    output = OutputFolder(spark, tmp_path)
    for start_id in (0, 1000):
        with output.publish() as edition:
            edition.append(
                "seen", spark.range(start_id, start_id + 1000), bucket_by="id"
            )
    batch_df = spark.range(900, 2100)
    existing_df = read_by_keys(edition, "seen", batch_df)
    new_df = filter_new_records(edition, "seen", batch_df, "id")
    assert not shuffled_scans(existing_df) and not shuffled_scans(new_df)
    assert (existing_df.count(), new_df.count()) == (1100, 100)
    assert "EqualTo(id,5)" in physical_plan(
        read_by_keys(edition, "seen", spark.range(5, 6))
    )

    unaffected_folders = edition.folders("seen", lambda label: label == "1")
    with output.publish() as edition:
        assert rows(delete_by_keys(edition, "seen", spark.range(1999, 2500))) == [
            (1999,)
        ]
    assert edition.read("seen").count() == 1999 and set(unaffected_folders) < set(
        edition.folders("seen")
    )


def test_incremental_refresh_processes_only_new_and_late_rows(
    spark, dataset, tmp_path, monkeypatch
):
    initial = {
        "store_sales": [sale("A", "2023-05-01"), sale("B", "2023-06-01")],
        "warranty": [claim("C", "2023-08-01")],
    }
    folder = dataset(**initial)
    output = OutputFolder(spark, tmp_path)
    incremental_experience_refresh(spark, folder, output.path)
    assert rows(output.read("waiting_claims")) == [("C", 1)]

    sales = [
        *initial["store_sales"],
        sale("C", "2023-07-01"),
        sale("D", "2025-02-01"),
        sale("E", None),
    ]
    write_parquet(Path(folder) / "store_sales.parquet", SALES.struct, sales)
    write_parquet(
        Path(folder) / "warranty.parquet",
        WARRANTY.struct,
        [*initial["warranty"], claim("A", "2025-02-02")],
    )
    processed_ids = []
    original_apply = ExperienceLedger.apply

    def spy_apply(ledger, name, batch_sales, *args):
        processed_ids.extend(rows(batch_sales, "sale_id"))
        original_apply(ledger, name, batch_sales, *args)

    monkeypatch.setattr(ExperienceLedger, "apply", spy_apply)
    refreshed = incremental_experience_refresh(spark, folder, output.path)
    assert_same_rows(
        refreshed, run_duckdb(folder, get_query_sql(incremental_experience_refresh))
    )
    assert (
        sorted(processed_ids) == [("C",), ("D",), ("E",)]
        and output.read("waiting_claims").isEmpty()
    )

    files = set(tmp_path.rglob("*"))
    incremental_experience_refresh(spark, folder, output.path)
    assert set(tmp_path.rglob("*")) == files


@pytest.mark.parametrize(
    "stream", [matching.stream_claim_sale_match, matching.stream_experience_refresh]
)
def test_stream_clears_pending_claims_once_matched_and_removes_work_folders(
    spark, tmp_path, stream
):
    for i in range(5):
        write_parquet(
            tmp_path / f"store_sales.parquet/{i}.parquet", SALES.struct, [sale(f"R{i}")]
        )
        write_parquet(
            tmp_path / f"warranty.parquet/{i}.parquet",
            WARRANTY.struct,
            [claim(f"R{i + 1}")],
        )
    initial_folders = list_work_folders(spark)
    output = OutputFolder(spark, tmp_path / "out")
    stream(spark, str(tmp_path), output.path, pace=ONE_FILE_PER_BATCH)
    edition = output.current()
    assert rows(edition.read("early_claims"), "sale_id") == [("R5",)]
    assert max(len(edition.folders(name)) for name in edition.table_names) == 2
    assert list_work_folders(spark) == initial_folders


def test_claims_match_redelivered_sales_once_without_shuffling_history(
    spark, tmp_path, monkeypatch, as_on_a_cluster
):
    (sales, claims), shuffled_sales_scans = make_sales_and_claims(150, 300), []

    def spy_materialise(df, purpose):
        shuffled_sales_scans.append(
            [scan for scan in shuffled_scans(df) if "arrived_sales" in scan]
        )
        return storage.materialise(df, purpose)

    monkeypatch.setattr(matching, "materialise", spy_materialise)
    for batch_id, batch_claims in enumerate([claims[:150], claims]):
        write_parquet(
            tmp_path / f"store_sales.parquet/{batch_id}.parquet",
            SALES.struct,
            sales + sales[:1] * 100,
        )
        write_parquet(
            tmp_path / f"warranty.parquet/{batch_id}.parquet",
            WARRANTY.struct,
            batch_claims,
        )
        matched = matching.stream_claim_sale_match(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert sorted_rows(
        matched, "claim_id", "claim_date", "sale_id", "repair_status"
    ) == sorted(claims)
    assert shuffled_sales_scans == [[], []]


def test_resumed_stream_matches_sales_in_existing_state_store(spark, tmp_path):
    folder = str(tmp_path)
    output = OutputFolder(spark, tmp_path / "out")
    write_parquet(
        tmp_path / "store_sales.parquet/0.parquet", SALES.struct, [sale("R1")]
    )
    write_parquet(
        tmp_path / "warranty.parquet/0.parquet", WARRANTY.struct, [claim("R2")]
    )
    sales = stream_table(spark, folder, SALES).drop("quantity")
    claims = stream_table(spark, folder, WARRANTY)
    run_stream(
        matching._stream_state_updates(sales, claims),
        output,
        matching._match_from_state,
        TriggerConfig(),
        "update",
    )

    write_parquet(
        tmp_path / "store_sales.parquet/1.parquet", SALES.struct, [sale("R2")]
    )
    write_parquet(
        tmp_path / "warranty.parquet/1.parquet", WARRANTY.struct, [claim("R1")]
    )
    assert sorted_rows(
        matching.stream_claim_sale_match(spark, folder, output.path), "sale_id"
    ) == [("R1",), ("R2",)]


def test_ingest_receipts_are_read_without_scanning_accepted_sales(spark, tmp_path):
    files = {
        f"sales_{i}.csv": [header(SALES), f"R{i},2021-01-01,S1,P1,2", "bad"]
        for i in range(4)
    }
    output = OutputFolder(spark, tmp_path / "out")
    receipts = ingest.stream_sales_ingest(
        spark, write_files(tmp_path, files), output.path, pace=ONE_FILE_PER_BATCH
    )
    assert sorted_rows(receipts) == [
        (name, 1, 1, 2, day("2021-01-01"), day("2021-01-01")) for name in files
    ]
    assert not any("accepted_sales" in file for file in receipts.inputFiles())
    assert (
        len(output.current().folders("accepted_sales")) == 1
        and output.read("accepted_sales").count() == 4
    )


def test_risk_watch_reindexes_sales_only_when_they_change(spark, dataset, tmp_path):
    sales_and_claims = make_sales_and_claims(100, 0)
    source = dataset(**combine_sales_and_claims(sales_and_claims))
    output = OutputFolder(spark, tmp_path / "out")
    index_versions = []
    for batch_id in range(3):
        if batch_id == 2:
            write_parquet(
                Path(source) / "store_sales.parquet",
                SALES.struct,
                [*sales_and_claims[0], sale()],
            )
        write_parquet(
            tmp_path / f"warranty.parquet/{batch_id}.parquet",
            WARRANTY.struct,
            [claim(sales_and_claims[0][0][0])],
        )
        monitors.stream_product_risk_watch(
            spark, source, output.path, arrivals=str(tmp_path)
        )
        index_versions += [
            Path(folder).parent.name
            for folder in output.current().folders("sale_products")
        ]
    assert index_versions == ["000001", "000001", "000003"]
    assert rows(output.read("product_claims")) == [("P1", 3)] and rows(
        output.read("product_exposure")
    ) == [("P1", 101)]

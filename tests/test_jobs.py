"""Tests for job outputs, idempotency and recovery from interrupted runs."""

import csv
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimtally import OutputFolder, Portfolio
from claimtally.crosscheck import get_query_sql
from claimtally.plans import (
    audit,
    export,
    incremental,
    layout,
    load,
    merge,
    refresh,
    reviews,
)
from claimtally.registry import queries
from claimtally.reports import risk, scores
from claimtally.schema import SALES, TABLES, WARRANTY
from tests.datasets import (
    read_archived_files,
    day,
    header,
    sale,
    stored_rows,
    write_minimal_delivery,
    write_files,
)
from tests.helpers import assert_same_rows, run_duckdb, frame, rows, stopping_at


@pytest.fixture(scope="module")
def awkward_files(awkward, tmp_path_factory) -> str:
    return write_files(tmp_path_factory.mktemp("files"), read_archived_files(awkward))


def test_every_csv_line_is_loaded_or_rejected(spark, awkward, awkward_files, tmp_path):
    outcomes = load.load_star_schema(spark, awkward_files, str(tmp_path))
    assert_same_rows(
        outcomes, run_duckdb(awkward, get_query_sql(load.load_star_schema))
    )
    output = OutputFolder(spark, tmp_path)
    loaded = {
        table.name: output.read(table.name).toArrow().to_pydict() for table in TABLES
    }
    rejected = output.read("rejected_lines").collect()
    for table in TABLES:
        keys, files = loaded[table.name][table.key], read_archived_files(awkward, table)
        assert list(loaded[table.name]) == table.columns
        assert len(set(keys)) == len(keys) and None not in keys
        for parent in table.parents:
            assert set(loaded[table.name][parent.key]) <= {
                None,
                *loaded[parent.name][parent.key],
            }
        table_rejects = [line for line in rejected if line.table_name == table.name]
        assert all(
            files[line.file_name][line.line_no - 1] == line.line_text
            for line in table_rejects
        )
        assert len(keys) + len(table_rejects) == sum(
            bool(line) for lines in files.values() for line in lines[1:]
        )


def test_load_replaces_existing_tables_only_on_success(spark, tmp_path):
    output = OutputFolder(spark, tmp_path / "out")
    lines_with_bad_update = ["R1,,S1,P1,1", "R1,,S1,P1,2", "R1,,S9,P1,3"]
    load.load_star_schema(
        spark,
        write_minimal_delivery(tmp_path / "old", *lines_with_bad_update),
        output.path,
    )
    new_delivery = write_minimal_delivery(tmp_path / "new", "R2,,S1,P1,5")
    with stopping_at("warranty"):
        load.load_star_schema(spark, new_delivery, output.path)
    assert rows(output.read("store_sales"), "sale_id", "quantity") == [("R1", 2)]
    assert rows(risk.portfolio_baseline(spark, output.path)) == [(1, 1, 100.0, 100.0)]
    load.load_star_schema(spark, new_delivery, output.path)
    assert rows(output.read("store_sales"), "sale_id", "quantity") == [("R2", 5)]


def test_audit_writes_failing_rows_for_each_check(spark, dataset, tmp_path):
    future_sale = sale(on="2022-06-16")
    folder = dataset(store_sales=[sale(on="2022-06-15"), future_sale, future_sale])
    summary = dict(
        rows(
            audit.data_quality_audit(
                spark, folder, str(tmp_path), as_of=day("2022-06-15")
            )
        )
    )
    output = OutputFolder(spark, tmp_path)
    assert {name: count for name, count in summary.items() if count} == {
        "duplicate_sale_id": 1,
        "future_sale": 2,
    }
    assert {name: output.read(name).count() for name in summary} == summary
    assert rows(output.read("future_sale")) == [future_sale, future_sale]
    assert rows(output.read("sale_date_range")) == [
        (day("2022-06-15"), day("2022-06-16"))
    ]


def test_every_record_is_either_clean_or_quarantined(spark, awkward, tmp_path):
    audit.quarantine_bad_records(spark, awkward, str(tmp_path))
    output = OutputFolder(spark, tmp_path)
    for table, kind in ((SALES, "sales"), (WARRANTY, "claims")):
        output_rows = rows(output.read(f"clean_{kind}")) + rows(
            output.read(f"quarantined_{kind}"), *table.columns
        )
        assert len(output_rows) == len(set(output_rows)) and set(output_rows) == set(
            stored_rows(awkward, table)
        )
    assert (
        output.read("clean_claims")
        .join(output.read("clean_sales"), "sale_id", "left_anti")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("job", "reports"),
    [
        (reviews.exploratory_profile, 11),
        (reviews.business_report, 15),
        (reviews.risk_review, 11),
    ],
)
def test_report_pack_matches_standalone_reports(spark, awkward, tmp_path, job, reports):
    job(spark, awkward, str(tmp_path))
    snapshot = OutputFolder(spark, tmp_path).current()
    assert len(snapshot.table_names) == reports
    for name in snapshot.table_names:
        sql = get_query_sql(queries()[name])
        assert_same_rows(
            snapshot.read(name),
            run_duckdb(awkward, sql) if sql else queries()[name](spark, awkward),
        )


def test_refresh_resumes_after_failure_and_restarts_on_new_files(spark, tmp_path):
    delivery = write_minimal_delivery(tmp_path / "in", "R1,2021-02-01,S1,P1,2")
    output = OutputFolder(spark, tmp_path / "out")
    with stopping_at("sales_per_year"):
        refresh.full_refresh(spark, delivery, output.path)
    assert output.current().note["finished"] == ["tables", "audit"]
    assert output.child("profile").current().table_names == []

    for _ in range(2):
        assert rows(refresh.full_refresh(spark, delivery, output.path)) == [
            (2021, 1, 2, 20, 1)
        ]
        runs = {
            stage: output.child(stage).current().number
            for stage in output.current().note["finished"]
        }
        assert runs == {
            "tables": 1,
            "audit": 1,
            "profile": 2,
            "business": 1,
            "risk": 1,
            "export": 1,
            "overview": 1,
        }

    write_files(
        tmp_path / "in", {"sales_more.csv": [header(SALES), "R2,2021-02-02,S1,P1,1"]}
    )
    with stopping_at("summary"):
        refresh.full_refresh(spark, delivery, output.path)
    assert output.current().note["finished"] == ["tables"]
    assert output.child("tables").read("store_sales").count() == 2


@pytest.mark.parametrize(
    "job", [merge.merge_sales_deliveries, merge.merge_product_catalog]
)
def test_in_place_merge_is_atomic_and_idempotent(
    spark, awkward, awkward_files, tmp_path, job
):
    output = OutputFolder(spark, tmp_path)
    with output.publish() as initial_snapshot:
        initial_snapshot.write_all(
            {
                table.name: Portfolio.of(spark, awkward).distinct(table)
                for table in TABLES
            }
        )
    with stopping_at("invalid_sales_lines", "invalid_product_lines"):
        job(spark, output.path, output.path, dataset=awkward_files)
    assert output.current().number == initial_snapshot.number

    first_run = job(spark, output.path, output.path, dataset=awkward_files)
    assert_same_rows(first_run, run_duckdb(awkward, get_query_sql(job)))
    second_run = job(spark, output.path, output.path, dataset=awkward_files)
    assert_same_rows(
        second_run.select(first_run.columns[:5]),
        first_run.select(first_run.columns[:5]),
    )
    assert set(rows(second_run, "merge_action")) == {("unchanged",)}


def test_merge_quarantines_invalid_lines(spark, dataset, tmp_path):
    folder = dataset(
        sales_csv={"a.csv": [header(SALES), "R1,,S1,P1,2", "R1,,S1,P1,two"]}
    )
    assert rows(
        merge.merge_sales_deliveries(spark, folder, str(tmp_path)), "quantity"
    ) == [(2,)]
    invalid_lines = OutputFolder(spark, tmp_path).read("invalid_sales_lines")
    assert rows(invalid_lines) == [("a.csv", 3, "R1,,S1,P1,two", "bad_quantity")]


def test_monthly_sales_prunes_and_overwrites_partitions(spark, awkward, tmp_path):
    layout.publish_sales_by_month(spark, awkward, str(tmp_path))
    table = layout.MonthlySales(spark, str(tmp_path))
    sales = set(stored_rows(awkward, SALES))
    assert sorted(rows(table.read())) == sorted(sales)

    period_sales = table.read_period(day("2022-02-10"), day("2022-03-03"))
    assert {Path(file).parent.name for file in period_sales.inputFiles()} == {
        "sale_month=2022-02",
        "sale_month=2022-03",
    }
    assert set(rows(period_sales)) == {
        row for row in sales if "2022-02-10" <= str(row[1]) <= "2022-03-03"
    }

    other_files = {
        file
        for file in table.read().inputFiles()
        if "=2022-03" not in file and "=undated" not in file
    }
    corrected = sale(on="2022-03-31")
    corrections = frame(spark, SALES.struct, [corrected, sale(on="2022-04-01")])
    table.rewrite_month(corrections, day("2022-03-15"))
    table.rewrite_month(corrections, None)
    assert other_files < set(table.read().inputFiles())
    assert set(rows(table.read())) == {
        row for row in sales if row[1] and str(row[1])[:7] != "2022-03"
    } | {corrected}


def test_ledger_is_idempotent_and_independent_of_batch_boundaries(
    spark, awkward, tmp_path
):
    sales = stored_rows(awkward, SALES)
    claims = stored_rows(awkward, WARRANTY)
    random.Random(3).shuffle(sales)
    batches = {
        "claims before any sale": ([], claims[:300]),
        "some of each": (sales[:1500], claims[300:500]),
        "the same under another name": (sales[:1500], claims[300:500]),
        "the rest": (sales[1500:], claims[500:]),
    }
    ledger = incremental.ExperienceLedger(spark, str(tmp_path))
    for name in [*batches, "some of each"]:
        batch_sales, batch_claims = batches[name]
        ledger.apply(
            name,
            frame(spark, SALES.struct, batch_sales),
            frame(spark, WARRANTY.struct, batch_claims),
        )
    assert ledger.applied_batches() == list(batches)
    assert_same_rows(
        ledger.read(),
        run_duckdb(awkward, get_query_sql(incremental.incremental_experience_refresh)),
    )


def test_backfill_resumes_from_first_unapplied_batch(spark, awkward, tmp_path):
    with stopping_at("monthly_experience", after=1):
        incremental.incremental_experience_refresh(spark, awkward, str(tmp_path))
    ledger = incremental.ExperienceLedger(spark, str(tmp_path))
    assert len(ledger.applied_batches()) == 1
    assert ledger.read().agg(F.max("sale_month")).first()[0] == day("2023-12-01")
    result = incremental.incremental_experience_refresh(spark, awkward, str(tmp_path))
    assert_same_rows(
        result,
        run_duckdb(awkward, get_query_sql(incremental.incremental_experience_refresh)),
    )

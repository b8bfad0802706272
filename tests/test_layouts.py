"""Tests for partitioned inputs, reordered columns and the storage layout of job outputs."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import year

from claimtally import OutputFolder, Portfolio
from claimtally.plans import conform, export, load, merge, refresh, update
from claimtally.reports import quality, risk
from claimtally.schema import SALES, TABLES, WARRANTY
from claimtally.sources import deliveries
from tests.datasets import claim, day, header, sale, write_minimal_delivery, write_files
from tests.helpers import rows, shuffled_scans, sorted_rows, stopping_at

COUNTRY_BEFORE_CITY = {
    "stores.csv": ["Store ID,Store Name,Country,City", "S1,Harbour,Norland,Portby"]
}


def read_csv_reports(folder: Path) -> dict[str, list[dict]]:
    files = folder.rglob("*.csv")
    return {
        str(file.relative_to(folder)): list(
            csv.DictReader(file.read_text().splitlines())
        )
        for file in files
    }


@pytest.fixture(scope="module")
def partitioned(spark, awkward, tmp_path_factory) -> str:
    """Write a dataset with sales partitioned by product_id and claims by a derived year column."""
    folder = tmp_path_factory.mktemp("partitioned")
    portfolio = Portfolio.of(spark, awkward)
    writers = {table: portfolio.stored(table).write for table in TABLES}
    writers[SALES] = writers[SALES].partitionBy("product_id")
    writers[WARRANTY] = (
        portfolio.stored(WARRANTY)
        .withColumn("year", year("claim_date"))
        .write.partitionBy("year")
    )
    for table, writer in writers.items():
        writer.parquet(f"{folder}/{table.name}.parquet")
    return str(folder)


def test_in_place_merge_keeps_other_tables_readable(spark, dataset, as_on_a_cluster):
    duplicate_claim = claim("R2")
    sales_files = {"a.csv": [header(SALES), "R2,,S1,P1,2"]}
    folder = dataset(
        store_sales=[sale("R1")],
        warranty=[duplicate_claim, duplicate_claim],
        sales_csv=sales_files,
    )
    merge.merge_sales_deliveries(spark, folder, folder)
    assert rows(risk.country_experience(spark, folder)) == [
        ("Norland", 2, 3, 1, 50.0, 0.0)
    ]
    assert not any(
        "store_sales" in scan
        for scan in shuffled_scans(risk.portfolio_baseline(spark, folder))
    )


def test_refresh_parses_once_and_output_sales_need_no_shuffle(
    spark, tmp_path, monkeypatch, as_on_a_cluster
):
    delivery = write_minimal_delivery(tmp_path / "in", *["R1,2021-02-01,S1,P1,2"] * 200)
    write_files(
        tmp_path / "in",
        {"warranty_hot.csv": [header(WARRANTY), *(f"H{n},,R1," for n in range(200))]},
    )
    parsed, parse = [], deliveries.parse_records
    monkeypatch.setattr(
        deliveries,
        "parse_records",
        lambda lines, table: parsed.append(table) or parse(lines, table),
    )
    assert rows(refresh.full_refresh(spark, delivery, str(tmp_path / "out"))) == [
        (2021, 1, 2, 20, 201)
    ]
    assert sorted(table.name for table in parsed) == sorted(
        table.name for table in TABLES
    )
    for report in (risk.portfolio_baseline, quality.claims_before_sale):
        assert not any(
            "store_sales" in scan
            for scan in shuffled_scans(report(spark, f"{tmp_path}/out/tables"))
        )


def test_csv_reports_have_stable_paths_and_are_unchanged_by_failed_run(
    spark, tmp_path, caplog
):
    output = OutputFolder(spark, tmp_path / "out")
    first_delivery = write_minimal_delivery(tmp_path / "first", "R1,2021-02-01,S1,P1,1")
    second_delivery = write_minimal_delivery(
        tmp_path / "second", "R1,2021-02-01,S1,P1,1", "R2,2021-02-01,S1,P1,1"
    )
    for delivery in (first_delivery, second_delivery):
        write_files(Path(delivery), COUNTRY_BEFORE_CITY)

    export.warranty_experience_export(
        spark, first_delivery, output.path, min_exposure=1
    )
    first_reports = read_csv_reports(tmp_path / "out")
    assert rows(output.read("header_check").filter("NOT header_ok"), "file_name") == [
        ("stores.csv",)
    ]
    assert "stores.csv was read by position" in caplog.text
    with stopping_at("sale_claim_master"):
        export.warranty_experience_export(spark, second_delivery, output.path)
    assert read_csv_reports(tmp_path / "out") == first_reports

    export.warranty_experience_export(
        spark, second_delivery, output.path, min_exposure=1, by_header=True
    )
    second_reports = read_csv_reports(tmp_path / "out")
    assert len(second_reports) == 11 and second_reports.keys() == first_reports.keys()
    assert [
        run["actuarial_summary.csv"][0]["total_sales"]
        for run in (first_reports, second_reports)
    ] == ["1", "2"]
    assert [
        run["risk_by_country.csv"][0]["country"]
        for run in (first_reports, second_reports)
    ] == ["Portby", "Norland"]


def test_rejects_folder_with_both_csv_files_and_archive(spark, dataset):
    folder = write_files(
        Path(dataset()), {"sales_late.csv": [header(SALES), "R1,,S1,P1,1"]}
    )
    with pytest.raises(ValueError, match="both CSV files and a line archive"):
        load.read_sales_csv(spark, folder)


def test_conformed_delivery_matches_original_loaded_by_header(spark, tmp_path):
    delivery = write_minimal_delivery(tmp_path / "in", "R1,2021-02-01,S1,P1,1")
    conformed = OutputFolder(spark, tmp_path / "out")
    reordered_csv = [
        'Quantity," Sale ID",note,sale_date,store_id,sale_id',
        '2,R1,"a, b",01/01/2030,S1,x',
        'two,"R""2",,,S1,',
        "R3,2021-02-01,S1,P1,1",
    ]
    write_files(Path(delivery), COUNTRY_BEFORE_CITY | {"sales_2.csv": reordered_csv})
    profile = conform.conform_deliveries(
        spark, delivery, conformed.path, as_of=day("2025-01-01")
    )
    assert sorted_rows(
        profile.filter("file_name = 'sales_2.csv'").drop("source_table", "file_name")
    ) == [
        ("product_id", None, 2, 0, 0, 0, 0),
        ("quantity", 1, 2, 2, 2, 1, 0),
        ("sale_date", 4, 2, 1, 1, 0, 1),
        ("sale_id", 2, 2, 2, 2, 0, 0),
        ("store_id", 5, 2, 2, 1, 0, 0),
    ]
    findings = (
        conformed.read("header_findings").filter("file_name = 'sales_2.csv'").first()
    )
    assert findings[2:] == (
        ["product_id"],
        ["note"],
        ["sale_id"],
        ["sale_id", "sale_date", "store_id", "quantity"],
    )
    assert rows(conformed.read("malformed_lines")) == [
        ("sales_csv", "sales_2.csv", 4, "R3,2021-02-01,S1,P1,1")
    ]

    for source, by_header in ((conformed.path, False), (delivery, True)):
        loaded = OutputFolder(spark)
        load.load_star_schema(spark, source, loaded.path, by_header=by_header)
        assert rows(loaded.read("stores")) == [("S1", "Harbour", "Portby", "Norland")]
        assert rows(loaded.read("store_sales")) == [
            sale("R1", "2030-01-01", "S1", None, 2)
        ]
        assert loaded.read("header_check").filter("NOT header_ok").count() == (
            2 if by_header else 0
        )


def test_update_is_atomic_and_idempotent(spark, dataset, tmp_path):
    source = dataset(store_sales=[sale("R0"), sale("R1")], warranty=[claim("R0")])
    output = tmp_path / "out"
    delivery = write_minimal_delivery(
        tmp_path / "in", "R1,2021-02-01,S1,P1,3", "R2,2021-02-01,S1,P1,many"
    )
    store_update = {
        "stores.csv": ["country,store_id,city,store_name", "Sudland,S1,Portby,Harbour"]
    }
    write_files(
        Path(delivery), store_update | {"sales_short.csv": ["sale_id,quantity", "R9,1"]}
    )
    tables = OutputFolder(spark, output / "tables")
    with stopping_at("warranty"):
        update.update_and_republish(spark, source, str(output), dataset=delivery)
    assert tables.current().table_names == []

    segment_changes = update.update_and_republish(
        spark, source, str(output), dataset=delivery
    )
    assert sorted_rows(segment_changes) == [
        ("Norland", "Phones", 2, 0, 1, 0, 200, 0),
        ("Sudland", "Phones", 0, 2, 0, 2, 0, 40),
    ]
    assert rows(tables.read("skipped_files"), "file_name") == [("sales_short.csv",)]
    assert rows(tables.read("invalid_lines"), "file_name", "problem") == [
        ("sales.csv", "bad_quantity")
    ]
    assert OutputFolder(spark, output / "audit").read("summary").count() == 12

    reports = read_csv_reports(output)
    rerun_changes = update.update_and_republish(
        spark, tables.path, str(output), dataset=delivery
    )
    assert rows(rerun_changes) == [("Sudland", "Phones", 2, 2, 2, 2, 40, 40)]
    assert len(reports) == 11 and read_csv_reports(output) == reports

"""Tests that end-to-end jobs limit scans of large tables and that shared scans do not change results."""

import re

import pytest

from claimtally import OutputFolder, Portfolio
from claimtally.crosscheck import get_query_sql
from claimtally.plans import audit, refresh, update
from claimtally.plans.layout import publish_bucketed_tables
from claimtally.plans.reviews import BUSINESS_GRAINS
from claimtally.reports import profile, quality, stores
from claimtally.schema import SALES
from tests.datasets import claim, day, header, sale, store
from tests.helpers import (
    assert_same_rows,
    run_duckdb,
    physical_plan,
    rows,
    settings,
    sorted_rows,
)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame that is written."""
    plans, dataframe_class = [], type(spark.range(0))
    get_writer = dataframe_class.write.fget

    def record_plan(df):
        plans.append(physical_plan(df))
        return get_writer(df)

    monkeypatch.setattr(dataframe_class, "write", property(record_plan))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        yield plans


def count_scans(location: str, plans: list[str]) -> int:
    return len(re.findall(f"FileScan.*{location}", "\n".join(plans)))


def test_update_scans_updated_sales_once_for_totals_and_once_for_audit(
    spark, dataset, tmp_path, written_plans
):
    sales = [
        sale("R1"),
        sale("BARE", None, None, None, None),
        sale("OLD", "1900-01-01", "S9"),
    ]
    claims = [claim("R1"), claim("BARE", None), claim(None)]
    csv_files = {
        "a.csv": [header(SALES), "R1,2021-02-01,S1,P1,3", "R2,2030-01-01,S1,P1,1"]
    }
    folder = dataset(store_sales=sales * 2, warranty=claims * 2, sales_csv=csv_files)
    assert sorted_rows(update.update_and_republish(spark, folder, str(tmp_path))) == [
        ("Norland", "Phones", 1, 2, 1, 1, 100, 400),
        (None, "Phones", 1, 1, 0, 0, 100, 100),
        (None, None, 1, 1, 1, 1, 0, 0),
    ]
    audit_output = OutputFolder(spark, tmp_path / "audit")
    assert rows(audit_output.read("sale_date_range")) == [
        (day("1900-01-01"), day("2030-01-01"))
    ]
    assert dict(rows(audit_output.read("summary").filter("violations > 0"))) == {
        "sale_without_store": 2,
        "sale_without_product": 1,
        "claim_without_sale": 1,
        "invalid_quantity": 1,
        "sale_before_launch": 1,
        "future_sale": 1,
    }
    assert count_scans("tables/000001/store_sales", written_plans) == 2


def test_duplicate_store_id_does_not_double_portfolio_totals(spark, dataset):
    # These synthetic rows violate the table's unique key: one store ID appears in two countries.
    folder = dataset(
        stores=[store(), store(country="Sudland")],
        store_sales=[sale("R1")],
        warranty=[claim("R1")],
    )
    preaggregated = update._preaggregate_sales(spark, Portfolio.of(spark, folder))
    assert rows(preaggregated.grand_total()) == [(1, 1)]
    snapshot_diff = update._compare_snapshots(after=preaggregated)
    assert sorted_rows(snapshot_diff, "country", "sales_after") == [
        ("Norland", 1),
        ("Sudland", 1),
    ]


def test_audit_scans_bucketed_sales_once_without_sorting_them(
    spark, dataset, tmp_path, written_plans, as_on_a_cluster
):
    invalid_sales = [sale("BARE", None, None, None, None), sale("BOTH", quantity=0)]
    claims = [
        claim("BOTH"),
        claim("CLAIMED"),
        claim("CLAIMED"),
        claim("NONE"),
        claim(None),
    ]
    folder = dataset(
        store_sales=[*invalid_sales, sale("CLAIMED"), sale("PLAIN")], warranty=claims
    )
    publish_bucketed_tables(spark, folder, str(tmp_path))
    written_plans.clear()
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        invalid_df, candidates_df = audit._select_sales_to_audit(
            spark, Portfolio.of(spark, str(tmp_path)), day("2025-01-01")
        )
    assert sorted_rows(invalid_df) == invalid_sales
    assert sorted_rows(candidates_df, "sale_id", "row_count") == [
        ("BOTH", 1),
        ("CLAIMED", 1),
    ]
    (plan,) = written_plans
    assert count_scans("store_sales", [plan]) == 1
    expected_claim_sorts = 1
    assert plan.count("Sort [sale_id") == expected_claim_sorts


def test_refresh_checks_headers_once_and_profiles_sales_from_aggregates(
    spark, awkward, tmp_path, written_plans
):
    assert_same_rows(
        refresh.full_refresh(spark, awkward, str(tmp_path)),
        run_duckdb(awkward, get_query_sql(refresh.full_refresh)),
    )
    assert_same_rows(
        *(
            OutputFolder(spark, tmp_path / stage).read("header_check")
            for stage in ("tables", "export")
        )
    )
    parse_and_header_scans = totals_and_audit_scans = 2
    assert count_scans("sales_csv.parquet", written_plans) == parse_and_header_scans
    post_load_plans = [
        plan for plan in written_plans if "InMemoryTableScan" not in plan
    ]
    assert (
        count_scans("tables/000001/store_sales", post_load_plans)
        == totals_and_audit_scans
    )


def test_report_prunes_aggregate_partitions_by_grain(spark, awkward):
    delays = Portfolio.of(spark, awkward).summarised(*BUSINESS_GRAINS).delays()
    assert re.search(r"PartitionFilters: \[[^]]*grain", physical_plan(delays))


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_profile_of_preaggregated_sales_counts_every_stored_row(spark, dataset, copies):
    sales = [
        sale("R1", quantity=3),
        sale("BARE", None, None, None, None),
        sale("ODD", "1900-01-01", "S9", "P9", -1),
    ]
    folder = dataset(
        store_sales=sales * copies,
        warranty=[claim("R1"), claim("R1", "2023-01-01"), claim(None)],
    )
    portfolio = Portfolio(
        Portfolio.of(spark, folder).stored,
        unique_keys=[] if copies > 1 else [SALES.name],
    )
    preaggregated = portfolio.summarised(*BUSINESS_GRAINS)
    count_reports = (
        profile.table_row_counts,
        profile.sales_totals,
        profile.sales_per_year,
    )
    for report in (*count_reports, quality.sale_date_range, stores.store_monthly_trend):
        assert_same_rows(
            report(spark, preaggregated), run_duckdb(folder, get_query_sql(report))
        )

"""Check that large tables are deduplicated across many small tasks, with the same results as for small tables."""

import re
from pathlib import Path

import pytest

from claimtally import OutputFolder, Portfolio
from claimtally.crosscheck import get_query_sql
from claimtally.plans import audit
from claimtally.plans.layout import MonthlySales, publish_sales_by_month
from claimtally.reports import quality, timing
from claimtally.schema import SALES
from claimtally.sources.editions import Edition
from tests.datasets import claim, sale, make_sales_and_claims
from tests.helpers import (
    assert_same_rows,
    run_duckdb,
    physical_plan,
    rows,
    settings,
    sorted_rows,
)

TASKS = 13


@pytest.fixture
def crowded(spark, dataset, as_on_a_cluster):
    """Yield a skewed dataset whose sales span 13 tasks. One hot key has many duplicates and many claims."""
    base_sales, base_claims = make_sales_and_claims(200, 30)
    sales = [
        *base_sales,
        *base_sales[:5],
        *[sale("HOT")] * 100,
        sale("BARE", None, None, None, None),
        sale("NEW", "2024-01-01"),
    ]
    edge_claims = [
        claim("HOT", "2022-01-01"),
        claim("BARE"),
        claim("NEW"),
        claim("NONE"),
        claim(None),
    ]
    folder = dataset(
        store_sales=sales,
        warranty=[
            *base_claims,
            *edge_claims,
            *edge_claims,
            *(claim("HOT") for _ in range(40)),
        ],
    )
    task_bytes = (Path(folder) / "store_sales.parquet").stat().st_size // TASKS + 1
    with settings(spark, {"spark.claimtally.mergeTaskBytes": str(task_bytes)}):
        yield folder


def assert_partitioned_by_size(df) -> None:
    """Assert that sales are hash-partitioned by sale_id, with the partition count derived from the table size."""
    plan = physical_plan(df)
    assert re.search(
        rf"hashpartitioning\(sale_id#\d+, {TASKS}\), REPARTITION_BY_NUM", plan
    )


@pytest.mark.parametrize(
    "report",
    [
        timing.claim_filing_shares,
        timing.claim_timing_distribution,
        timing.claim_timing_unrounded,
        quality.claims_without_sale,
        quality.claims_before_sale,
    ],
)
def test_claim_sale_join_is_partitioned_by_size(spark, crowded, report):
    assert_partitioned_by_size(report(spark, crowded))
    assert_same_rows(report(spark, crowded), run_duckdb(crowded, get_query_sql(report)))


def test_only_hot_keys_are_deduplicated_before_shuffle(spark, crowded):
    before_shuffle = physical_plan(Portfolio.of(spark, crowded).sales).partition(
        "REPARTITION_BY_NUM"
    )[2]
    other_keys_plan, hot_keys_plan, _ = before_shuffle.split("FileScan")
    assert "Aggregate" not in other_keys_plan and "Aggregate" in hot_keys_plan


def test_audit_duplicate_count_is_partitioned_by_size(spark, crowded):
    duplicate_or_claimed = audit._get_duplicate_or_claimed_sales(
        Portfolio.of(spark, crowded)
    )
    assert_partitioned_by_size(duplicate_or_claimed)
    assert sorted(
        row.row_count for row in duplicate_or_claimed.filter("row_count > 1").collect()
    ) == [2, 2, 2, 2, 2, 100]
    assert_same_rows(
        audit.data_quality_audit(spark, crowded),
        run_duckdb(crowded, get_query_sql(audit.data_quality_audit)),
    )


def test_monthly_sales_deduplication_is_partitioned_by_size(spark, crowded, tmp_path):
    assert_partitioned_by_size(Portfolio.of(spark, crowded).distinct(SALES))
    recent_sales = publish_sales_by_month(spark, crowded, str(tmp_path))
    assert_same_rows(
        recent_sales, run_duckdb(crowded, get_query_sql(publish_sales_by_month))
    )
    assert_same_rows(
        MonthlySales(spark, str(tmp_path)).read(),
        run_duckdb(crowded, "SELECT DISTINCT * FROM store_sales"),
    )


def test_quarantine_deduplication_is_partitioned_by_size(spark, crowded, monkeypatch):
    plans, original_write = {}, Edition.write

    def spy_write(edition, name, df):
        assert_partitioned_by_size(df)
        plans[name] = physical_plan(df)
        return original_write(edition, name, df)

    monkeypatch.setattr(Edition, "write", spy_write)
    quarantined = audit.quarantine_bad_records(spark, crowded)
    assert_same_rows(
        quarantined, run_duckdb(crowded, get_query_sql(audit.quarantine_bad_records))
    )
    for name in ("clean_sales", "quarantined_sales"):
        after_shuffle = plans[name].partition("REPARTITION_BY_NUM")[0]
        assert "Aggregate" not in after_shuffle and after_shuffle.count("Sort [") == 1


@pytest.mark.parametrize("task_bytes", ["100", "6000000"])
def test_quarantine_preserves_null_ids_and_distinct_rows_with_same_id(
    spark, dataset, tmp_path, task_bytes
):
    # Synthetic rows that violate the table's key constraints: one id with two quantities, and a null id.
    clean_sales = [
        sale("R1", quantity=1),
        sale("R1", quantity=2),
        sale("R2", None),
        (None, *sale()[1:]),
    ]
    invalid_sale = sale("R3", None, None, None, None)
    valid_claim = claim("R1")
    orphan_claim = claim(None)
    folder = dataset(
        store_sales=[*clean_sales, invalid_sale] * 2,
        warranty=[valid_claim, orphan_claim] * 2,
    )
    with settings(spark, {"spark.claimtally.mergeTaskBytes": task_bytes}):
        audit.quarantine_bad_records(spark, folder, str(tmp_path))
    output = OutputFolder(spark, tmp_path)
    assert sorted_rows(output.read("clean_sales")) == clean_sales
    assert rows(output.read("quarantined_sales")) == [
        (*invalid_sale, "unknown_store,unknown_product,invalid_quantity")
    ]
    assert rows(output.read("clean_claims")) == [valid_claim]
    assert rows(output.read("quarantined_claims")) == [(*orphan_claim, "unknown_sale")]

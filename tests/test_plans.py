"""Tests for the reports' physical plans, with auto-broadcast disabled to simulate large tables."""

import inspect
import re

import pytest

from claimtally import Portfolio
from claimtally.plans.layout import publish_bucketed_tables
from claimtally.plans.reviews import BUSINESS_GRAINS
from claimtally.registry import queries
from claimtally.reports import products, quality, risk, scores, segments, stores, timing
from tests.helpers import assert_same_rows, settings

LAZY_REPORTS = {
    name: query
    for name, query in queries().items()
    if query.__module__.startswith("claimtally.reports")
    and "output_dir" not in inspect.signature(query).parameters
}


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def find_sales_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "store_sales.parquet" in line
    ]


@pytest.mark.parametrize("report", LAZY_REPORTS.values(), ids=LAZY_REPORTS)
def test_reports_avoid_forced_broadcasts_cross_joins_and_unexpected_udfs(
    spark, small, plan_of, report
):
    plan = plan_of(report(spark, small))
    assert not re.search("Broadcast|Cartesian|BatchEvalPython", plan)
    assert ("ArrowEvalPython" in plan) == (report is quality.inconsistent_labels)


@pytest.mark.parametrize(
    "report",
    [
        risk.portfolio_baseline,
        scores.segment_risk_scores,
        scores.sale_claim_master,
        segments.store_scorecard,
    ],
)
def test_sales_are_scanned_once_and_claims_join_reuses_shuffle(
    spark, small, plan_of, report
):
    plan = plan_of(report(spark, small))
    assert len(find_sales_scans(plan)) == 1
    expected_shuffles = 2  # One for sales and one for claims
    assert (
        len(re.findall(r"Exchange hashpartitioning\(sale_id#\d+, \d+\)", plan))
        == expected_shuffles
    )


def test_claims_before_sale_uses_single_sort_merge_join(spark, small, plan_of):
    assert plan_of(quality.claims_before_sale(spark, small)).count("SortMergeJoin") == 1


def test_unused_columns_are_pruned(spark, small, plan_of):
    (scan,) = find_sales_scans(plan_of(risk.store_risk_screen(spark, small)))
    assert "ReadSchema: struct<sale_id:string,store_id:string>" in scan


@pytest.mark.parametrize(
    ("report", "pushed"),
    [
        (quality.future_sales, "GreaterThan(sale_date,2025-10-15)"),
        (stores.store_monthly_calendar, "GreaterThanOrEqual(sale_date,2020-01-01)"),
        (products.product_revenue_concentration, "GreaterThan(quantity,0)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(spark, small, plan_of, report, pushed):
    (scan,) = find_sales_scans(plan_of(report(spark, small)))
    assert pushed in scan


def test_summarised_portfolio_skips_sales_scan_for_preaggregated_grains(
    spark, small, plan_of
):
    portfolio = Portfolio.of(spark, small).summarised(*BUSINESS_GRAINS)
    for report in (
        risk.country_experience,
        products.lifecycle_sales,
        timing.claim_timing_distribution,
    ):
        assert not find_sales_scans(plan_of(report(spark, portfolio)))
    assert find_sales_scans(plan_of(segments.experience_cube(spark, portfolio)))


def test_bucketed_sales_are_not_shuffled_for_claims_join(
    spark, awkward, plan_of, tmp_path
):
    publish_bucketed_tables(spark, awkward, str(tmp_path / "it's here"))
    assert not spark.catalog.listTables(pattern="claimtally_*")
    baseline = risk.portfolio_baseline(spark, str(tmp_path / "it's here"))
    plan = plan_of(baseline)
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1
    assert_same_rows(baseline, risk.portfolio_baseline(spark, awkward))

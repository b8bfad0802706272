"""The three standard report suites: the data profile, the business report and the risk review."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from claimtally.concurrency import JobPool
from claimtally.defaults import MIN_EXPOSURE
from claimtally.operators.portfolio import Portfolio, Source
from claimtally.operators.totals import combine_single_rows
from claimtally.reports import products, profile, risk, scenarios, stores, timing
from claimtally.sources.editions import OutputFolder
from claimtally.sources.storage import job_scope

Report = Callable[..., DataFrame]

# Pre-aggregation grains shared by the reports in a suite, so that each suite shuffles the sales only once.
_PRODUCT_MONTH_GRAIN = ("product_id", "sale_year", "sale_month", "age_band")
_STORE_DAY_GRAIN = ("store_id", "sale_year", "sale_month", "sale_date")
RISK_GRAINS = (("days_to_claim",), ("store_id",), _PRODUCT_MONTH_GRAIN)
BUSINESS_GRAINS = (
    ("days_to_claim",),
    _PRODUCT_MONTH_GRAIN,
    ("store_id", "product_id"),
    _STORE_DAY_GRAIN,
)

_PROFILE_REPORTS = (
    profile.table_row_counts,
    profile.stores_per_country,
    profile.stores_by_location,
    profile.catalog_size,
    profile.products_per_category,
    profile.price_statistics,
    profile.launches_per_year,
    profile.sales_totals,
    profile.sales_per_year,
    profile.claim_total,
    profile.claims_by_repair_status,
)

_BUSINESS_REPORTS = (
    products.kpi_snapshot,
    stores.store_rank_by_country,
    stores.store_yearly_growth,
    risk.stores_above_company_claim_rate,
    products.category_revenue_share,
    products.top_products_by_country,
    products.price_segment_performance,
    stores.store_monthly_trend,
    stores.best_and_worst_months,
    stores.above_average_months,
    timing.claim_filing_shares,
    risk.top_claim_rate_products,
    risk.category_claim_rates,
    products.lifecycle_sales,
    risk.lifecycle_claim_incidence,
)

_RISK_REPORTS = (
    risk.portfolio_baseline,
    risk.category_experience,
    risk.country_experience,
    risk.price_band_experience,
    timing.claim_timing_distribution,
    risk.lifecycle_claim_frequency,
    risk.monthly_claim_rate_change,
    scenarios.claim_growth_scenarios,
)
_RISK_SCREENS = (
    risk.product_risk_screen,
    risk.store_risk_screen,
    risk.composite_risk_score,
)


def _bind_reports_by_name(reports: Iterable[Report], **options) -> dict[str, Report]:
    return {report.__name__: partial(report, **options) for report in reports}


def _publish(
    spark: SparkSession,
    portfolio: Portfolio,
    output_dir: str | None,
    reports: Mapping[str, Report],
) -> dict[str, DataFrame]:
    with OutputFolder(spark, output_dir).publish() as edition, JobPool(spark) as pool:
        report_dfs = pool.map(
            lambda name: edition.write(name, reports[name](spark, portfolio)), reports
        )
        return dict(zip(reports, report_dfs))


def exploratory_profile(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Profile the stored tables, publish each report under its name, and return a single-row summary."""
    report_dfs = _publish(
        spark,
        Portfolio.of(spark, source),
        output_dir,
        _bind_reports_by_name(_PROFILE_REPORTS),
    )
    return combine_single_rows(
        report_dfs["stores_per_country"].agg(
            zeroifnull(F.sum("store_count")).alias("total_stores")
        ),
        report_dfs["catalog_size"].select("total_categories", "total_products"),
        report_dfs["sales_totals"].select("total_transactions"),
        report_dfs["claim_total"],
        report_dfs["price_statistics"],
        report_dfs["sales_totals"].select(
            "total_units_sold", "avg_units_per_transaction"
        ),
    )


def business_report(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the store, product, seasonality and claim reports, and return the KPI snapshot."""
    with job_scope(spark):
        portfolio = Portfolio.of(spark, source).summarised(*BUSINESS_GRAINS)
        return _publish(
            spark, portfolio, output_dir, _bind_reports_by_name(_BUSINESS_REPORTS)
        )["kpi_snapshot"]


def risk_review(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    min_exposure: int = MIN_EXPOSURE,
) -> DataFrame:
    """Publish the segment comparisons, claim timing, trend and scenarios, and return the baseline."""
    reports = _bind_reports_by_name(_RISK_REPORTS) | _bind_reports_by_name(
        _RISK_SCREENS, min_exposure=min_exposure
    )
    with job_scope(spark):
        portfolio = Portfolio.of(spark, source).summarised(*RISK_GRAINS)
        return _publish(spark, portfolio, output_dir, reports)["portfolio_baseline"]

"""Tests for error-prone report definitions, using datasets small enough to verify by hand."""

from datetime import timedelta
from decimal import Decimal

import pytest

from claimtally import Portfolio
from claimtally.reports import (
    cohorts,
    products,
    profile,
    quality,
    risk,
    scenarios,
    scores,
    stores,
    timing,
)
from claimtally.schema import TABLES
from tests.datasets import (
    combine_sales_and_claims,
    claim,
    day,
    product,
    sale,
    store,
    make_sales_and_claims,
)
from tests.helpers import assert_same_rows, rows, settings, sorted_rows


def test_risk_reports_deduplicate_rows_and_avoid_claim_join_fanout(spark, dataset):
    sales = [sale("R0", quantity=1), sale("R1", quantity=10), sale("R3", quantity=100)]
    claims = [claim("R1"), claim("R3"), claim("R3"), claim("R3"), claim("NO-RECEIPT")]
    folder = dataset(store_sales=sales * 2, warranty=claims * 3)
    assert rows(risk.country_experience(spark, folder)) == [
        ("Norland", 3, 111, 4, 133.33, 0.0)
    ]
    assert rows(risk.lifecycle_claim_frequency(spark, folder)) == [
        ("18+ Months", 3, 4, 133.33)
    ]
    assert rows(risk.lifecycle_claim_incidence(spark, folder)) == [
        ("18+ Months", 3, 2, 66.67)
    ]
    assert rows(profile.sales_totals(spark, folder)) == [(6, 222, 37.0)]
    assert rows(profile.claim_total(spark, folder)) == [(15,)]


def test_unknown_stores_count_toward_portfolio_but_appear_only_in_scores(
    spark, dataset
):
    folder = dataset(
        **combine_sales_and_claims(
            make_sales_and_claims(4, 1), make_sales_and_claims(4, 3, store_id="s1")
        )
    )
    assert rows(risk.country_experience(spark, folder)) == [
        ("Norland", 4, 4, 1, 25.0, -25.0)
    ]
    by_country = scores.risk_by_country(spark, folder, min_exposure=1)
    assert rows(by_country, "country", "relative_risk_index") == [
        (None, 50.0),
        ("Norland", -50.0),
    ]


def test_min_exposure_is_inclusive(spark, dataset):
    sales_by_product = {"P99": 99, "P100": 100, "P101": 101}
    sales_and_claims = [
        make_sales_and_claims(sale_count, 5, product_id=product_id)
        for product_id, sale_count in sales_by_product.items()
    ]
    folder = dataset(
        products=[product(product_id, product_id) for product_id in sales_by_product],
        **combine_sales_and_claims(*sales_and_claims),
    )
    for report in (
        risk.product_risk_screen,
        risk.top_claim_rate_products,
        scores.risk_score_summary,
    ):
        assert rows(report(spark, folder), "product_name") == [("P100",), ("P101",)]
    assert rows(
        risk.composite_risk_score(spark, folder, min_exposure=1, top=1), "product_id"
    ) == [("P99",)]


def test_store_can_exceed_company_rate_due_to_rounding(spark, dataset):
    stores_above_rate = risk.stores_above_company_claim_rate(
        spark, dataset(**combine_sales_and_claims(make_sales_and_claims(3, 2)))
    )
    assert rows(stores_above_rate, "store_claim_rate", "company_claim_rate") == [
        (66.67, 66.67)
    ]
    assert risk.stores_above_company_claim_rate(
        spark, dataset(**combine_sales_and_claims(make_sales_and_claims(4, 1)))
    ).isEmpty()


def test_monthly_change_from_rounded_and_exact_rates(spark, dataset):
    months = [
        make_sales_and_claims(2, 0, on="2021-01-05"),
        make_sales_and_claims(300, 1, on="2021-03-05"),
        make_sales_and_claims(150, 1, on=None),
    ]
    folder = dataset(**combine_sales_and_claims(*months))
    rounded = risk.monthly_claim_rate_change(spark, folder)
    assert rows(rounded, "claim_rate_pct", "mom_change_pct") == [
        (0.0, None),
        (0.33, None),
        (0.67, 103.03),
    ]
    exact = scores.monthly_claim_trends(spark, folder)
    assert rows(exact, "sale_month", "month_over_month_change_pct") == [
        ("2021-01", None),
        ("2021-03", None),
        (None, pytest.approx(100)),
    ]


def test_growth_and_stress_scenarios_round_halves_differently(spark, dataset):
    folder = dataset(**combine_sales_and_claims(make_sales_and_claims(400, 15)))
    assert rows(scenarios.claim_growth_scenarios(spark, folder)) == [
        (400, 15, 17, 18, 20, 4.13, 4.5, 4.88)
    ]
    assert rows(scenarios.stress_test_results(spark, folder)) == [
        (10, 16, 4.12, 2),
        (20, 18, 4.5, 3),
        (30, 20, 4.88, 4),
    ]


def test_delay_thresholds_are_inclusive_and_claims_before_sale_are_flagged(
    spark, dataset
):
    delays = [-1, 0, 30, 31, 90, 91, 180, 365, 366]
    claims = [
        claim("R1", str(day("2022-01-01") + timedelta(delay))) for delay in delays
    ] + [claim("R1", None)]
    folder = dataset(store_sales=[sale("R1", "2022-01-01")], warranty=claims)
    assert rows(timing.claim_timing_distribution(spark, folder)) == [
        (8, 25.0, 50.0, 75.0, 87.5, 144.13, 90.5)
    ]
    assert rows(quality.claims_before_sale(spark, folder), "claim_date") == [
        (day("2021-12-31"),)
    ]


def test_timing_without_claims_is_null_in_review_and_zero_in_export(spark, dataset):
    folder = dataset(store_sales=[sale()])
    assert rows(timing.claim_timing_distribution(spark, folder)) == [(0, *[None] * 6)]
    assert rows(timing.claim_timing_unrounded(spark, folder)) == [(0, *[0.0] * 6)]


def test_tied_stores_share_rank_and_null_totals_rank_first(spark, dataset):
    units = {"S1": 5, "S2": 5, "S3": 1, "S4": None}
    sales = [
        sale(store_id=store_id, quantity=quantity)
        for store_id, quantity in units.items()
    ]
    folder = dataset(
        stores=[store(store_id) for store_id in [*units, "S5"]], store_sales=sales
    )
    expected_ranks = [("S4", 1), ("S1", 2), ("S2", 2), ("S3", 4)]
    assert (
        rows(stores.store_rank_by_country(spark, folder), "store_id", "sales_rank")
        == expected_ranks
    )
    assert (
        rows(
            stores.store_rank_by_country(spark, folder, top=2), "store_id", "sales_rank"
        )
        == expected_ranks[:3]
    )


def test_best_and_worst_months_keeps_ties_and_labels_single_month_best(spark, dataset):
    units = {
        "2021-01-01": 9,
        "2021-02-01": 9,
        "2021-03-01": 5,
        "2021-04-01": -1,
        "2022-07-01": 2,
    }
    folder = dataset(
        store_sales=[
            sale(on=sale_date, quantity=quantity)
            for sale_date, quantity in units.items()
        ]
    )
    assert rows(
        stores.best_and_worst_months(spark, folder), "sales_month", "month_performance"
    ) == [
        (1, "Best Month"),
        (2, "Best Month"),
        (4, "Worst Month"),
        (7, "Best Month"),
    ]


def test_trend_skips_missing_months_and_calendar_zero_fills_them(spark, dataset):
    folder = dataset(
        store_sales=[
            sale(on="2025-07-09", quantity=4),
            sale(on="2025-09-09", quantity=6),
        ]
    )
    trend = stores.store_monthly_trend(spark, folder)
    assert rows(trend, "running_total_units", "mom_growth_percentage") == [
        (4, None),
        (10, 50.0),
    ]
    calendar = stores.store_monthly_calendar(spark, folder).orderBy("sales_month")
    assert rows(calendar, "monthly_units", "mom_growth_pct") == [
        (4, None),
        (0, -100.0),
        (6, None),
        (0, -100.0),
    ]


def test_trend_starts_four_years_before_latest_sale_across_stores(spark, dataset):
    sales = [
        sale(on="2020-03-14", quantity=1),
        sale(on="2020-03-15", quantity=2),
        sale(None, "2024-03-15", None),
    ]
    assert rows(
        stores.store_monthly_trend(spark, dataset(store_sales=sales)), "monthly_units"
    ) == [(2,)]


def test_kpi_snapshot_counts_all_claims_but_only_catalog_sales(spark, dataset):
    sales = [
        sale(on="2020-05-01", quantity=4),
        sale(on="2023-01-01"),
        sale(on=None),
        sale(product_id="P0"),
    ]
    folder = dataset(store_sales=sales, warranty=[claim("NO-RECEIPT")])
    assert rows(products.kpi_snapshot(spark, folder)) == [
        (3, 6, Decimal("600.00"), 1, 33.33, 2023, -75.0)
    ]


def test_invalid_dimension_rows_are_reported_with_all_columns(spark, dataset):
    product_rows = [
        product(),
        product("P2", price="0"),
        product("P3", category_id=None, price=None),
    ]
    store_rows = [
        store(),
        store("S2", city=""),
        store("S3", city=None),
        store("S4", country=None),
    ]
    folder = dataset(
        products=product_rows,
        stores=store_rows,
        categories=[("C1", "Phones"), ("C2", "Unused")],
    )
    assert sorted_rows(quality.invalid_prices(spark, folder)) == product_rows[1:]
    assert (
        sorted_rows(quality.products_without_category(spark, folder))
        == product_rows[2:]
    )
    assert sorted_rows(quality.stores_without_location(spark, folder)) == store_rows[2:]
    assert rows(profile.stores_per_country(spark, folder)) == [
        ("Norland", 3),
        (None, 1),
    ]
    assert rows(profile.catalog_size(spark, folder)) == [(3, 2)]
    assert rows(profile.products_per_category(spark, folder)) == [
        ("Phones", 2),
        ("Unused", 0),
    ]
    assert rows(profile.price_statistics(spark, folder)) == [
        (Decimal(0), Decimal(100), 50.0)
    ]


def test_survival_estimate_right_censors_recent_sales(spark, dataset):
    sales = [
        sale("R1", "2025-01-01"),
        sale("R2", "2025-01-01"),
        sale("R3", "2025-01-01"),
        sale("R4", "2025-10-01"),
    ]
    claims = [
        claim("R1", "2025-01-11"),
        claim("R1", "2025-01-12"),
        claim("R2", "2025-01-31"),
    ]
    survival_curve = cohorts.time_to_first_claim(
        spark, dataset(store_sales=sales, warranty=claims)
    )
    assert sorted_rows(survival_curve) == [
        ("C1", 10, 4, 1, 0.75),
        ("C1", 30, 2, 1, 0.375),
    ]


def test_warranty_coverage_spans_366_days_inclusive(spark, dataset):
    claims = [claim("R1", "2023-01-31"), claim("R1", "2023-02-01")]
    monthly_frequency = cohorts.in_force_claim_frequency(
        spark, dataset(store_sales=[sale("R1", "2022-01-31")], warranty=claims)
    )
    exposure_rows = sorted_rows(
        monthly_frequency, "calendar_month", "exposure_days", "claims"
    )
    assert (exposure_rows[0], exposure_rows[-1]) == (
        (day("2022-01-01"), 1, 0),
        (day("2023-01-01"), 31, 1),
    )
    assert sum(days for _, days, _ in exposure_rows) == 366


def test_spike_must_exceed_three_standard_deviations(spark, dataset):
    history = make_sales_and_claims(100, 1, on="2021-01-01")
    for claim_count, is_spike in ((4, False), (5, True)):
        folder = dataset(
            **combine_sales_and_claims(
                history, make_sales_and_claims(100, claim_count, on="2023-01-31")
            )
        )
        assert rows(
            cohorts.product_claim_spikes(spark, folder), "expected_claims", "is_spike"
        ) == [(1.0, is_spike)]


def test_reports_accept_filtered_portfolio_built_from_dataframes(spark, dataset):
    recent = make_sales_and_claims(10, 1, on="2024-01-01")
    folder = dataset(
        **combine_sales_and_claims(recent, make_sales_and_claims(5, 5, on="2020-06-01"))
    )
    table_dfs = {
        table.name: spark.read.parquet(f"{folder}/{table.name}.parquet")
        for table in TABLES
    }
    portfolio = Portfolio.from_frames(**table_dfs).where_sales(
        "sale_date >= '2024-01-01'"
    )
    assert_same_rows(
        risk.portfolio_baseline(spark, portfolio),
        risk.portfolio_baseline(spark, dataset(**combine_sales_and_claims(recent))),
    )


def test_recent_cohort_is_projected_from_claim_development_of_older_cohorts(
    spark, dataset
):
    july_sales, _ = make_sales_and_claims(10, 0, on="2025-07-20")
    september_sales, _ = make_sales_and_claims(30, 0, on="2025-09-20")
    claims = [
        claim(july_sales[0][0], claim_date)
        for claim_date in ("2025-07-21", "2025-08-01", "2025-09-30", "2025-10-01")
    ]
    projection = cohorts.ultimate_claim_projection(
        spark, dataset(store_sales=july_sales + september_sales, warranty=claims)
    )
    assert rows(projection) == [
        (day("2025-07-01"), 10, 3, 0.0, 30.0),
        (day("2025-09-01"), 30, 0, 6.0, 20.0),
    ]


def test_calendars_do_not_depend_on_session_time_zone(spark, dataset):
    folder = dataset(store_sales=[sale(on="2023-10-01"), sale(on="1900-01-01")])
    reports = (
        stores.store_monthly_calendar,
        cohorts.in_force_claim_frequency,
        scores.monthly_claim_trends,
    )
    expected = [report(spark, folder).toArrow() for report in reports]
    # Midnight on 2023-10-01 does not exist in this time zone because of a DST transition.
    with settings(spark, {"spark.sql.session.timeZone": "America/Asuncion"}):
        for report, utc_result in zip(reports, expected):
            assert_same_rows(report(spark, folder), utc_result)

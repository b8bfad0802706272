"""Tests that sketch estimates stay within their documented error bounds relative to exact counts."""

from collections import Counter

import pytest

from claimtally import OutputFolder
from claimtally.reports import sketches
from claimtally.schema import SALES
from tests.datasets import sale, stored_rows
from tests.helpers import run_duckdb, rows

on_each_dataset = pytest.mark.parametrize(
    "folder", ["large", "awkward", "empty"], indirect=True
)


@on_each_dataset
def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = run_duckdb(
        folder,
        """
        SELECT ['country_year', 'country', 'year', 'all'][1 + grouping(country, sale_year)], country, sale_year,
            count(*), count(DISTINCT sale_id), count(DISTINCT product_id)
        FROM (SELECT *, year(sale_date) AS sale_year FROM store_sales LEFT JOIN stores USING (store_id))
        GROUP BY CUBE (country, sale_year) HAVING count(*) > 0
        """,
    )
    estimates = {
        row[:3]: row[3:] for row in rows(sketches.approx_sales_exposure(spark, folder))
    }
    assert len(estimates) == exact.num_rows
    for *group_key, row_count, sale_count, product_count in (
        row.values() for row in exact.to_pylist()
    ):
        expected_counts = [
            pytest.approx(count, rel=0.05, abs=2)
            for count in (sale_count, product_count)
        ]
        assert estimates[tuple(group_key)] == (row_count, *expected_counts)


def test_stored_sketches_merge_without_double_counting_sales(spark, small, tmp_path):
    baseline = (
        sketches.approx_sales_exposure(spark, small, str(tmp_path))
        .filter("scope = 'all'")
        .first()
    )
    sketches_df = OutputFolder(spark, tmp_path).read("exposure_sketches")
    merged = (
        sketches.estimate_exposure(sketches_df.unionByName(sketches_df))
        .filter("scope = 'all'")
        .first()
    )
    assert merged.stored_rows == 2 * baseline.stored_rows
    assert merged.approx_sales == pytest.approx(baseline.approx_sales, rel=0.02)


@on_each_dataset
def test_quantiles_are_observed_delays_within_rank_error_bounds(spark, folder):
    groups = run_duckdb(
        folder,
        """
        SELECT category_id, year(sale_date) AS sale_year, list(claim_date - sale_date) AS delays
        FROM (SELECT DISTINCT * FROM warranty) JOIN (SELECT DISTINCT * FROM store_sales) USING (sale_id)
        JOIN products USING (product_id) JOIN categories USING (category_id)
        WHERE claim_date >= sale_date GROUP BY ALL
        """,
    )
    estimates = {
        row[:2]: row[2:]
        for row in rows(sketches.approx_claim_delay_quantiles(spark, folder))
    }
    assert len(estimates) == groups.num_rows
    for category_id, sale_year, delays in (
        group.values() for group in groups.to_pylist()
    ):
        count, *values = estimates[category_id, sale_year]
        assert count == len(delays) and values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert value in delays
            assert (
                sum(delay <= value for delay in delays)
                >= (quantile - 0.005) * count - 1
            )
            assert (
                sum(delay < value for delay in delays) <= (quantile + 0.005) * count + 1
            )


def assert_frequent_pairs_found(spark, folder):
    exact_counts = Counter(
        row[2:4] for row in stored_rows(folder, SALES) if None not in row[2:4]
    )
    estimates = {
        row[:2]: row[2] for row in rows(sketches.frequent_store_products(spark, folder))
    }
    total = exact_counts.total()
    assert {
        pair for pair, count in exact_counts.items() if count >= 0.001 * total
    } <= set(estimates)
    for pair, estimate in estimates.items():
        assert (
            exact_counts[pair] >= 0.0005 * total
            and abs(estimate - exact_counts[pair]) <= 0.0005 * total
        )


@on_each_dataset
def test_frequent_pairs(spark, folder):
    assert_frequent_pairs_found(spark, folder)


def test_pairs_at_frequency_threshold_are_found_among_many_rare_pairs(spark, dataset):
    collision_prone_pairs = [("a:b", "c"), ("a", "b:c"), ("", ""), ("é", ":")]
    pairs = [
        collision_prone_pairs[n % 1000] if n % 1000 < 4 else (f"S{n}", "P1")
        for n in range(100_000)
    ]
    sales = [
        sale(store_id=store_id, product_id=product_id) for store_id, product_id in pairs
    ]
    assert_frequent_pairs_found(spark, dataset(store_sales=sales))

"""Validate models against brute-force implementations, holdout data and injected effects."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from claimtally import OutputFolder, Portfolio
from claimtally.functions.dates import shift_month
from claimtally.models import (
    anomalies,
    credibility,
    demand,
    frequency,
    peers,
    propensity,
)
from claimtally.models.factors import fit_to_tolerance
from claimtally.reports import cohorts
from claimtally.schema import SALES, TABLES, WARRANTY
from tests.datasets import (
    combine_sales_and_claims,
    claim,
    day,
    product,
    sale,
    store,
    stored_rows,
    make_sales_and_claims,
)
from tests.helpers import assert_same_rows, run_duckdb, frame, rows

SALES_WITH_CLAIMS_SQL = """
    SELECT *, (SELECT count(DISTINCT claim_id) FROM warranty w WHERE w.sale_id = s.sale_id) AS claims
    FROM (SELECT DISTINCT * FROM store_sales) s JOIN stores USING (store_id) JOIN products USING (product_id)
"""


def on(*datasets):
    return pytest.mark.parametrize("folder", datasets, indirect=True)


def query_segment_totals(
    folder: str, attributes: str, condition: str = "true"
) -> pd.DataFrame:
    aggregates = "count(*) AS sales_exposure, sum(claims)::BIGINT AS claims"
    sql = f"SELECT {attributes}, {aggregates} FROM ({SALES_WITH_CLAIMS_SQL}) WHERE {condition} GROUP BY ALL"
    return run_duckdb(folder, sql).to_pandas()


def read_tables(folder: str) -> dict[str, list]:
    return {table.name: stored_rows(folder, table) for table in TABLES}


@pytest.mark.parametrize(
    "model",
    [
        frequency.store_product_relativities,
        frequency.claim_frequency_model,
        credibility.credibility_weighted_rates,
        propensity.claim_propensity_scores,
        demand.store_demand_forecast,
        peers.store_mix_clusters,
        anomalies.unusual_store_months,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, model):
    assert rows(model(spark, empty)) == []


def test_models_handle_sales_without_claims(spark, dataset):
    folder = dataset(
        **combine_sales_and_claims(
            make_sales_and_claims(3, 0), make_sales_and_claims(1, 0, on="2024-01-01")
        )
    )
    assert rows(frequency.store_product_relativities(spark, folder), "relativity") == [
        (0.0,),
        (0.0,),
    ]
    assert rows(frequency.claim_frequency_model(spark, folder), "expected_claims") == [
        (0.0,)
    ]
    rates = credibility.credibility_weighted_rates(spark, folder)
    assert rows(rates, "prior_exposure", "credible_rate_pct") == [(1_000_000.0, 0.0)]
    assert rows(
        propensity.claim_propensity_scores(spark, folder), "claim_probability"
    ) == [(0.0,)]


@on("small", "awkward")
def test_relativities_match_reference_implementation(spark, folder):
    cells = query_segment_totals(folder, "product_id AS product, store_id AS store")
    rate = cells.claims.sum() / cells.sales_exposure.sum()
    factors = {"store": pd.Series(1.0, cells["store"].unique())}
    for fit_dim, fixed_dim in [("product", "store"), ("store", "product")] * 10:
        expected = (
            (rate * cells.sales_exposure * cells[fixed_dim].map(factors[fixed_dim]))
            .groupby(cells[fit_dim])
            .sum()
        )
        factors[fit_dim] = (cells.groupby(fit_dim).claims.sum() / expected).fillna(0)
    result = frequency.store_product_relativities(spark, folder).toPandas()
    for group_type, group in (
        result.sort_values("group_id").set_index("group_id").groupby("group_type")
    ):
        counts = cells.groupby(group_type)[["sales_exposure", "claims"]].sum()
        assert group[counts.columns].to_dict() == counts.to_dict()
        np.testing.assert_allclose(
            group.relativity, factors.pop(group_type), rtol=1e-10
        )
    assert not factors


@on("small", "medium", "awkward")
def test_frequency_model_matches_marginal_totals_and_published_factors(
    spark, folder, tmp_path
):
    attributes = ["category_id", "country", "price_band", "age_band"]
    cells = query_segment_totals(
        folder,
        """category_id, country, len([c FOR c IN [500, 1000, 1500] IF price >= c])::INT AS price_band,
        len([m FOR m IN [6, 12, 18] IF sale_date >= launch_date + to_months(m)])::INT AS age_band""",
        "price IS NOT NULL AND sale_date >= launch_date",
    )
    result = frequency.claim_frequency_model(spark, folder, str(tmp_path)).toPandas()
    assert sorted(result[cells.columns].astype(str).values.tolist()) == sorted(
        cells.astype(str).values.tolist()
    )

    factors = OutputFolder(spark, tmp_path).read("factors").collect()
    recomputed = result.sales_exposure * next(
        row.factor for row in factors if row.attribute == "base_rate"
    )
    for name in attributes:
        recomputed *= (
            result[name]
            .astype(str)
            .map({str(r.level): r.factor for r in factors if r.attribute == name})
        )
        marginals = result.groupby(name, dropna=False)[
            ["claims", "expected_claims"]
        ].sum()
        assert (
            (marginals.expected_claims - marginals.claims).abs()
            <= np.maximum(0.01 * marginals.claims, 0.5)
        ).all()
    np.testing.assert_allclose(result.expected_claims, recomputed, rtol=1e-10)


def test_fit_raises_on_non_convergence(spark):
    schema = "a string, b string, sales_exposure bigint, claims bigint"
    correlated_cells = frame(
        spark,
        schema,
        [("x", "x", 1000, 100), ("x", "y", 10, 50), ("y", "y", 1000, 400)],
    )
    with pytest.raises(ArithmeticError):
        fit_to_tolerance(correlated_cells, ["a", "b"], tolerance=1e-6, max_steps=4)


@on("medium", "awkward")
def test_prior_exposure_maximises_likelihood(spark, folder):
    cells = query_segment_totals(folder, "product_id, country")
    rate = cells.claims.sum() / cells.sales_exposure.sum()
    cell_counts = cells.groupby(["sales_exposure", "claims"]).size()

    def log_likelihood(k: float) -> float:
        a = k * rate
        return math.fsum(
            count
            * (
                math.lgamma(c + a)
                - math.lgamma(a)
                + a * math.log(k / (k + n))
                + c * math.log(n / (k + n))
            )
            for (n, c), count in cell_counts.items()
        )

    result = credibility.credibility_weighted_rates(spark, folder).toPandas()
    (k,) = set(result.prior_exposure)
    candidates = [max(1.0, k / 1.001), min(1e6, k * 1.001), *np.geomspace(1, 1e6, 30)]
    assert all(
        log_likelihood(k) >= log_likelihood(candidate) for candidate in candidates
    )
    assert len(result) == len(cells)
    weighted_rate = (
        result.credibility * result.claims / result.sales_exposure
        + (1 - result.credibility) * rate
    )
    np.testing.assert_allclose(result.credible_rate_pct, 100 * weighted_rate)


@on("medium", "large")
def test_propensity_auc_and_calibration_on_holdout_year(spark, folder, tmp_path):
    scores = propensity.claim_propensity_scores(spark, folder, str(tmp_path)).toPandas()
    holdout_ids = run_duckdb(
        folder, "SELECT sale_id FROM store_sales WHERE sale_date < '2024-10-01'"
    )["sale_id"]
    holdout = scores[scores.sale_id.isin(holdout_ids.to_pandas())]
    positives = holdout.claimed.sum()
    mean_rank = holdout.claim_probability.rank()[holdout.claimed].mean()
    auc = (mean_rank - (positives + 1) / 2) / (len(holdout) - positives)
    assert auc >= 0.65
    assert 0.75 <= holdout.claim_probability.mean() / holdout.claimed.mean() <= 1.25
    metrics = OutputFolder(spark, tmp_path).read("holdout_quality").first()
    assert (metrics.sales, metrics.claimed_sales) == (len(holdout), positives)
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-12)


def test_propensity_scores_all_recent_sales_without_label_leakage(
    spark, awkward, dataset, tmp_path
):
    scores = propensity.claim_propensity_scores(spark, awkward, str(tmp_path))
    labels_sql = """
        SELECT sale_id, coalesce(bool_or(claim_date - sale_date BETWEEN 0 AND 365), false) AS claimed
        FROM store_sales LEFT JOIN warranty USING (sale_id) WHERE sale_date >= '2023-10-01' GROUP BY ALL
    """
    assert_same_rows(scores.drop("claim_probability"), run_duckdb(awkward, labels_sql))
    assert all(
        0 <= probability <= 1 for (probability,) in rows(scores, "claim_probability")
    )

    recent_sales = [
        row
        for row in set(stored_rows(awkward, SALES))
        if row[1] and row[1] >= day("2023-10-01")
    ]
    all_claimed = stored_rows(awkward, WARRANTY) + [
        claim(row[0], str(row[1])) for row in recent_sales
    ]
    rescored = propensity.claim_propensity_scores(
        spark, dataset(**read_tables(awkward) | {"warranty": all_claimed})
    )
    assert_same_rows(rescored.drop("claimed"), scores.drop("claimed"))

    scoring_folder = dataset(
        **read_tables(awkward) | {"store_sales": recent_sales, "warranty": []}
    )
    assert_same_rows(
        propensity.score_sales(spark, scoring_folder, str(tmp_path)),
        scores.drop("claimed"),
    )


FORECAST_INPUT_SQL = """
    WITH sold AS (SELECT DISTINCT * FROM store_sales SEMI JOIN stores USING (store_id) WHERE quantity > 0),
    months AS (SELECT store_id, date_trunc('month', sale_date) AS m, sum(quantity) AS units FROM sold GROUP BY ALL),
    grid AS (
        SELECT store_id, make_date(2025, unnest(range(4, 10)), 1) AS forecast_month
        FROM sold WHERE sale_date < '2025-04-01' GROUP BY store_id
    )
    SELECT grid.*, coalesce(now.units, 0)::BIGINT AS actual_units, coalesce(past.units, 0)::BIGINT AS last_year
    FROM grid
    LEFT JOIN months now ON now.store_id = grid.store_id AND now.m = forecast_month
    LEFT JOIN months past ON past.store_id = grid.store_id AND past.m = forecast_month - INTERVAL 1 YEAR
"""


@on("small", "medium", "awkward")
def test_every_store_with_history_has_valid_forecast(spark, folder):
    result = demand.store_demand_forecast(spark, folder).toArrow()
    expected = run_duckdb(folder, FORECAST_INPUT_SQL)
    assert_same_rows(
        result.drop_columns("forecast_units"), expected.drop_columns("last_year")
    )
    assert all(0 <= units < math.inf for units in result["forecast_units"].to_pylist())


@on("medium", "large")
def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    result = demand.store_demand_forecast(spark, folder).toPandas()
    expected = run_duckdb(folder, FORECAST_INPUT_SQL).to_pandas()
    min_evaluation_units = 10_000
    assert (
        result.actual_units.sum() == expected.actual_units.sum() >= min_evaluation_units
    )
    error = (result.forecast_units - result.actual_units).abs().sum()
    assert error <= 0.95 * (expected.last_year - expected.actual_units).abs().sum()
    assert result.forecast_units.sum() == pytest.approx(
        result.actual_units.sum(), rel=0.15
    )


def test_forecast_has_no_leakage_from_forecast_horizon(spark, awkward, dataset):
    training_sales = [
        row
        for row in stored_rows(awkward, SALES)
        if row[1] and row[1] < day("2025-04-01")
    ]
    spike_sales = [sale(on="2025-04-01", quantity=900) for _ in range(50)]
    altered = dataset(
        **read_tables(awkward) | {"store_sales": training_sales + spike_sales}
    )
    forecasts = [
        demand.store_demand_forecast(spark, source).drop("actual_units")
        for source in (awkward, altered)
    ]
    assert_same_rows(*forecasts)


def test_forecast_is_robust_to_single_day_backlog_spike(spark, small, dataset):
    tables = read_tables(small)
    backlog = [
        sale(on="2024-06-03", store_id=tables["stores"][0][0]) for _ in range(3500)
    ]
    altered = dataset(**tables | {"store_sales": tables["store_sales"] + backlog})
    before, after = (
        demand.store_demand_forecast(spark, source).toPandas()
        for source in (small, altered)
    )
    assert after.forecast_units.sum() == pytest.approx(
        before.forecast_units.sum(), rel=0.05
    )


def write_thirteen_year_dataset(dataset, june_sales, *extra_sales) -> str:
    """Write eight stores with five sales per month, except that S0 has ``june_sales(year)`` sales each June."""
    months = [shift_month(day("2012-01-01"), n) for n in range(159)]
    sales = [
        sale(on=str(month), store_id=f"S{store_idx}")
        for store_idx in range(8)
        for month in months
        for _ in range(
            june_sales(month.year) if (store_idx, month.month) == (0, 6) else 5
        )
    ]
    return dataset(
        stores=[store(f"S{store_idx}") for store_idx in range(8)],
        store_sales=[*sales, *extra_sales],
    )


def collect_forecast(spark, folder: str) -> dict[tuple[str, int], float]:
    forecast = demand.store_demand_forecast(spark, folder).collect()
    return {
        (row.store_id, row.forecast_month.month): row.forecast_units for row in forecast
    }


def test_forecast_captures_seasonal_peak_and_ignores_placeholder_dates(spark, dataset):
    forecast = collect_forecast(
        spark, write_thirteen_year_dataset(dataset, lambda year: 30)
    )
    assert forecast == pytest.approx(
        {key: 30 if key == ("S0", 6) else 5 for key in forecast}, rel=0.06
    )
    undated = [sale(on="1900-01-01", store_id="S0") for _ in range(500)]
    assert collect_forecast(
        spark, write_thirteen_year_dataset(dataset, lambda year: 30, *undated)
    ) == pytest.approx(forecast)


def test_models_use_full_sales_history(spark, dataset):
    folder = write_thirteen_year_dataset(
        dataset,
        lambda year: 15 if year <= 2018 else 5,
        sale(on="1900-01-01", store_id="S0"),
    )
    assert collect_forecast(spark, folder)["S0", 6] > 8
    last_day = day("2025-03-31")
    assert (
        anomalies.unusual_store_months(spark, folder, as_of=last_day).count() == 8 * 159
    )
    assert (
        cohorts.ultimate_claim_projection(spark, folder, as_of=last_day).count() == 159
    )


def test_forecast_handles_closed_paused_and_new_stores(spark, dataset):
    months = [str(shift_month(day("2022-04-01"), n)) for n in range(36)]
    open_months = {
        "steady": months * 30,
        "closed": months[:30],
        "paused": months[:12] + months[24:],
        "new": months[-1:],
    }
    sales = [
        sale(on=m, store_id=name, quantity=2)
        for name in open_months
        for m in open_months[name]
        for _ in range(20)
    ]
    sales += [
        sale(on="1900-01-01", store_id="ancient"),
        sale(on="2025-05-01", store_id="later"),
    ]
    folder = dataset(
        stores=[store(name) for name in [*open_months, "ancient", "later"]],
        store_sales=sales,
    )
    forecast = (
        demand.store_demand_forecast(spark, folder)
        .toPandas()
        .groupby("store_id")
        .forecast_units.mean()
    )
    expected = {"steady": 1200, "closed": 0, "paused": 40, "new": 40, "ancient": 0}
    assert forecast.to_dict() == pytest.approx(expected, rel=0.05)


@on("small", "medium", "large")
def test_peer_groups_are_compact_converged_kmeans_clusters(spark, folder, tmp_path):
    cells = query_segment_totals(
        folder,
        "store_id, category_id",
        "category_id IN (SELECT category_id FROM categories)",
    )
    counts = cells.pivot(
        index="store_id", columns="category_id", values="sales_exposure"
    ).fillna(0)
    counts = counts[counts.sum(axis=1) >= 100]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = (
        peers.store_mix_clusters(spark, folder, str(tmp_path))
        .toPandas()
        .set_index("store_id")
        .sort_index()
    )
    assert result.sales_exposure.to_dict() == counts.sum(axis=1).to_dict()
    assert set(result.peer_group) == set(range(5))

    centroids = profiles.groupby(result.peer_group).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    np.testing.assert_allclose(
        result.distance_to_centre,
        distances[range(len(result)), result.peer_group],
        atol=1e-9,
    )
    assert (result.distance_to_centre <= distances.min(axis=1) + 1e-9).all()
    assert (result.distance_to_centre**2).sum() <= (
        (profiles - profiles.mean()) ** 2
    ).values.sum() / 2
    published = OutputFolder(spark, tmp_path).read("group_profiles").toPandas()
    published = published.pivot(
        index="peer_group", columns="category_id", values="mean_share"
    )
    np.testing.assert_allclose(published[centroids.columns], centroids, atol=1e-9)


@pytest.mark.parametrize("mixes", [[10], [10, 10, 90], [10] * 30 + [11, 12, 13, 99]])
def test_peer_group_count_matches_distinct_mixes_up_to_five(spark, dataset, mixes):
    sales_batches = [
        make_sales_and_claims(
            num_sales, 0, store_id=f"S{store_idx}", product_id=product_id
        )
        for store_idx, share in enumerate(mixes)
        for product_id, num_sales in (("P1", share), ("P2", 100 - share))
    ]
    folder = dataset(
        stores=[store(f"S{store_idx}") for store_idx in range(len(mixes))],
        products=[product(), product("P2", category_id="C.2")],
        categories=[("C1", "Phones"), ("C.2", "Cables")],
        **combine_sales_and_claims(*sales_batches),
    )
    result = peers.store_mix_clusters(spark, folder).toPandas()
    assert set(result.peer_group) == set(range(len(set(mixes))))
    assert result.distance_to_centre.max() < 1e-9


def test_injected_anomalies_are_flagged_for_review(spark, dataset):
    rng = random.Random(11)
    incidents = {
        ("S1", 5): "surge",
        ("S2", 9): "closure",
        ("S3", 12): "mix",
        ("S4", 15): "timing",
        ("S5", 20): "outcome",
    }
    sales, claims = [], []
    for store_idx in range(12):
        for month in range(24):
            incident = incidents.get((f"S{store_idx}", month))
            sale_date = shift_month(day("2022-01-01"), month)
            baseline = (100 + 10 * store_idx) * (2 if sale_date.month == 12 else 1)
            volume = {"surge": 2 * baseline, "closure": 0}.get(
                incident, round(rng.gauss(baseline, baseline**0.5))
            )
            for _ in range(volume):
                product_id = (
                    "P2"
                    if rng.random()
                    < (0.9 if incident == "mix" else 0.1 + store_idx / 30)
                    else "P1"
                )
                sales.append(sale(None, str(sale_date), f"S{store_idx}", product_id))
                if rng.random() < 0.3:
                    status = (
                        "Refunded"
                        if rng.random() < (0.9 if incident == "outcome" else 0.1)
                        else "Repaired"
                    )
                    claimed_sale = sales[-1] if incident != "timing" else sales[-1200]
                    claims.append(
                        claim(claimed_sale[0], str(sale_date + timedelta(9)), status)
                    )
    folder = dataset(
        stores=[store(f"S{store_idx}") for store_idx in range(12)],
        products=[product(), product("P2", category_id="C2")],
        store_sales=sales,
        warranty=claims,
    )
    ranked = (
        anomalies.unusual_store_months(spark, folder, as_of=day("2023-12-31"))
        .orderBy("review_rank")
        .collect()
    )
    assert [row.review_rank for row in ranked] == list(range(1, 12 * 24 + 1))
    signals = {"surge": "volume", "closure": "volume"}
    assert {
        (row.store_id, row.month, row.main_signal) for row in ranked if row.needs_review
    } == {
        (store_id, shift_month(day("2022-01-01"), month), signals.get(kind, kind))
        for (store_id, month), kind in incidents.items()
    }


def test_normal_variation_in_large_stores_is_not_flagged(spark, dataset):
    rng = random.Random(2)
    volumes = {
        (f"S{store_idx}", shift_month(day("2020-01-01"), month)): round(
            2000 * rng.uniform(0.8, 1.2)
        )
        for store_idx in range(12)
        for month in range(48)
    }
    volumes["S3", day("2022-05-01")] = 400
    monthly_counts = frame(
        spark,
        "store_id string, sale_date date, n int",
        [(*key, n) for key, n in volumes.items()],
    )
    sales = monthly_counts.selectExpr(
        "*", "explode(sequence(1, n)) AS serial"
    ).selectExpr(
        "concat_ws('/', store_id, sale_date, serial) AS sale_id",
        "*",
        "'P1' AS product_id",
        "1 AS quantity",
    )
    base = Portfolio.of(
        spark, dataset(stores=[store(f"S{store_idx}") for store_idx in range(12)])
    )
    portfolio = Portfolio.from_frames(
        **{table.name: base.stored(table) for table in TABLES} | {"store_sales": sales}
    )
    flagged = anomalies.unusual_store_months(
        spark, portfolio, as_of=day("2023-12-31")
    ).where("needs_review")
    assert rows(flagged, "store_id", "month") == [("S3", day("2022-05-01"))]


def test_anomaly_scores_are_finite_for_edge_case_data(spark, awkward, as_on_a_cluster):
    result = anomalies.unusual_store_months(spark, awkward).toPandas()
    assert not result.duplicated(["store_id", "month"]).any()
    assert np.isfinite(result.select_dtypes("number")).all(axis=None)
    active_stores = query_segment_totals(
        awkward, "store_id", "sale_date BETWEEN '1900-01-02' AND '2025-10-15'"
    )
    assert set(result.store_id) == set(active_stores.store_id)

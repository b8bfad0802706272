"""Check reports against hand-calculated results on a synthetic portfolio of ten sales and seven claims.

Six claims match a sale, so the portfolio's claim rate is 60%, and four of the ten sales have a claim.
"""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from math import sqrt

import pytest

from claimtally.registry import queries
from tests.datasets import claim, day, product, sale, store, write_dataset
from tests.helpers import rows

STORES = [
    store("S1", "Harbour", "Portby", "Norland"),
    store("S2", "Harbour", " portby", "Norland"),
    store("S3", "Kiosk", None, "Sudland"),
    store("S4", "Idle", "Portby", "Norland"),
]
CATEGORIES = [("C1", "Phones"), ("C2", "Cables"), ("C3", "Unused")]
PRODUCTS = [
    product("P1", "Alpha", "C1", "2021-01-01", "500.00"),
    product("P2", "Beta", "C2", "2022-03-01", "10.00"),
    product("P3", "Gamma", None, None, None),
    product("P4", "Delta", "C1", "2021-06-01", "1000.00"),
]
SALES = {
    "R0": sale("R0", "2021-02-20", "S2", "P9", 5),
    "R1": sale("R1", "2021-01-10", "S1", "P1", 2),
    "copy of R1": sale("R1", "2021-01-10", "S1", "P1", 2),
    "R2": sale("R2", "2021-02-10", "S1", "P1", 1),
    "R3": sale("R3", "2022-01-10", "S1", "P2", 6),
    "R4": sale("R4", "2022-03-01", "S2", "P2", 3),
    "R5": sale("R5", "2022-03-15", "S2", "P1", -1),
    "R6": sale("R6", None, "S1", "P2", None),
    "R7": sale("R7", "2022-03-20", "S3", "P3", 4),
    "R8": sale("R8", "2022-01-20", "S3", "P2", 1),
    "R9": sale("R9", "2022-03-25", "s1", "P1", 1),
}
CLAIMS = [
    claim("R1", "2021-01-20", "Repaired", "W1"),  # 10 days after the sale.
    claim("R1", "2021-01-20", "Repaired", "W1"),
    claim("R1", "2021-02-09", "REPAIRED", "W2"),  # 30 days after the sale.
    claim("R1", "2021-02-09", "On Bench", "W3"),  # 30 days after the sale.
    claim("R2", "2021-09-08", "Declined", "W4"),  # 210 days after the sale.
    claim("R4", "2022-02-27", None, "W5"),  # 2 days before the sale.
    claim("R9", "2022-03-30", "sent away", "W6"),  # 5 days after the sale.
    claim("NO-RECEIPT", "2022-03-01", "Received", "W7"),
]

OPTIONS = {
    "open_claim_backlog": {"as_of": day("2022-03-31")},
    "claim_development_triangle": {"as_of": day("2021-02-28")},
    "claim_seasonality": {"min_exposure": 2},
    "mix_adjusted_store_risk": {"min_exposure": 3},
    "claim_rate_confidence": {"z": 1.0},
    "store_risk_screen": {"min_exposure": 3},
    "store_scorecard": {"min_exposure": 4},
    "segment_risk_scores": {"min_exposure": 4},
    "risk_screen_backtest": {"min_exposure": 1},
}
MASTER_COLUMNS = [
    "sale_id",
    "claim_id",
    "country",
    "days_to_claim",
    "sale_month",
    "price_segment",
    "lifecycle_stage",
]
RESULT_FILTERS = {
    "experience_cube": lambda df: df.filter("total_level IN (3, 4, 7)"),
    "sale_claim_master": lambda df: df.select(MASTER_COLUMNS),
}
EXPECTED = {
    "duplicate_keys": [("store_sales", "R1", 2), ("warranty", "W1", 2)],
    "orphan_sales": [(*SALES["R0"], False, True), (*SALES["R9"], True, False)],
    "claims_without_sale": [CLAIMS[-1]],
    "invalid_quantities": [SALES["R5"], SALES["R6"]],
    "dimension_defects": [
        ("invalid_price", "P3", "Gamma", 1),
        ("product_missing_category", "P3", "Gamma", 1),
        ("store_missing_location", "S3", "Kiosk", 2),
    ],
    "sales_before_launch": [
        ("R3", day("2022-01-10"), "P2", day("2022-03-01")),
        ("R8", day("2022-01-20"), "P2", day("2022-03-01")),
    ],
    "cleaning_impact": [
        ("Phones", 4, 1500, 5, 2, 1500, 4),
        ("Cables", 4, 100, 1, 1, 30, 0),
        (None, 2, 0, 0, 0, 0, 0),
    ],
    "inconsistent_labels": [
        ("city", " portby", "portby", 1, "Portby"),
        ("city", "Portby", "portby", 2, "Portby"),
        ("repair_status", "REPAIRED", "repaired", 1, "Repaired"),
        ("repair_status", "Repaired", "repaired", 2, "Repaired"),
    ],
    "table_row_counts": [
        ("stores", 4),
        ("categories", 3),
        ("products", 4),
        ("store_sales", 11),
        ("warranty", 8),
    ],
    "stores_by_location": [
        ("Norland", " portby", 1, 3),
        ("Norland", "Portby", 2, 3),
        ("Sudland", None, 1, 1),
    ],
    "launches_per_year": [(2021, 2), (2022, 1), (None, 1)],
    "sales_per_year": [(2021, 4, 10), (2022, 6, 14), (None, 1, None)],
    "claims_by_repair_status": [
        ("Repaired", 2, 25),
        *[
            (status, 1, 12.5)
            for status in (
                "REPAIRED",
                "On Bench",
                "Declined",
                None,
                "sent away",
                "Received",
            )
        ],
    ],
    "store_yearly_growth": [
        ("S1", "Harbour", 2021, 3, None, None),
        ("S1", "Harbour", 2022, 6, 3, 100),
        ("S1", "Harbour", None, None, 6, None),
        ("S2", "Harbour", 2021, 5, None, None),
        ("S2", "Harbour", 2022, 2, 5, -60),
        ("S3", "Kiosk", 2022, 5, None, None),
    ],
    # Norland's monthly units are 2, 6, 6 and 2. Its two Januaries average exactly the mean, so January is excluded.
    "above_average_months": [("Norland", 2, 6, 4), ("Sudland", 3, 4, 2.5)],
    "yearly_trade": [
        (2021, 3, 8, 1500, 4),
        (2022, 6, 14, 100, 2),
        (None, 1, None, None, 0),
    ],
    "category_revenue_share": [("Phones", 1500, 93.75), ("Cables", 100, 6.25)],
    "top_products_by_country": [
        ("Norland", "P2", "Beta", 9, 1),
        ("Norland", "P1", "Alpha", 2, 2),
        ("Sudland", "P3", "Gamma", 4, 1),
        ("Sudland", "P2", "Beta", 1, 2),
    ],
    "product_revenue_concentration": [
        ("Norland", "P1", 1500, 1, 100 * 1500 / 1590),
        ("Norland", "P2", 90, 2, 100),
        ("Sudland", "P2", 10, 1, 100),
    ],
    "price_segment_performance": [
        ("Under $500", 1, 10, 1, 25),
        ("$500-$999", 1, 3, 5, 125),
        ("$1,000-$1,499", 1, 0, 0, None),
        ("$1,500+", 1, 4, 0, 0),
    ],
    "category_experience": [("Phones", 4, 5, 125, 65), ("Cables", 4, 1, 25, -35)],
    "category_claim_rates": [("Phones", 4, 5, 125), ("Cables", 4, 1, 25)],
    "price_band_experience": [
        ("Under 500", 4, 10, 1, 25),
        ("500-999", 4, 3, 5, 125),
        ("1500+", 1, 4, 0, 0),
    ],
    "store_risk_screen": [
        ("S1", "Harbour", "Norland", 4, 4, 100, 40),
        ("S2", "Harbour", "Norland", 3, 1, 33.33, -26.67),
    ],
    "claim_filing_shares": [(5, 80, 80, 80, 100)],
    # Days to claim are 5, 10, 30, 30 and 210, so the 0.9 quantile is interpolated 0.6 of the way from 30 to 210.
    "claim_timing_by_product": [("P1", 5, 80, 57, 10, 30, 138)],
    "open_claim_backlog": [
        ("Norland", "on bench", 1, 1, 415, 415),
        ("Norland", "unknown", 1, 1, 32, 32),
        (None, "received", 1, 0, 30, 30),
        (None, "unknown", 1, 0, 1, 1),
    ],
    "claim_development_triangle": [
        (day("2021-01-01"), 0, 1, 1, 1, 100),
        (day("2021-01-01"), 1, 1, 2, 3, 300),
        (day("2021-02-01"), 0, 2, 0, 0, 0),
    ],
    "repeat_claims": [
        ("W2", "R1", "P1", 2, "W1", "Repaired", 20),
        ("W3", "R1", "P1", 3, "W2", "REPAIRED", 0),
    ],
    # Norland has 5 claims on 6 sales with a non-null date.
    "claim_seasonality": [
        ("Norland", 1, 2, 3, 150, 1.8),
        ("Norland", 2, 2, 1, 50, 0.6),
        ("Norland", 3, 2, 1, 50, 0.6),
        ("Sudland", 1, 1, 0, 0, None),
        ("Sudland", 3, 1, 0, 0, None),
    ],
    # Expected claims per sale are 2 for P1 in 2021, 1/2 for P1 in 2022 and 1/3 for P2 in 2022.
    "mix_adjusted_store_risk": [
        ("S1", 4, 4, 13 / 3, 12 / 13),
        ("S2", 3, 1, 5 / 6, 6 / 5),
    ],
    # With z = 1, the Wilson limits for k of n are (k + 1/2 -+ sqrt(k (n - k) / n + 1/4)) / (n + 1).
    "claim_rate_confidence": [
        ("product", "P1", 4, 3, 50, 90, "above"),
        ("product", "P2", 4, 1, 10, 50, "unclear"),
        ("product", "P3", 1, 0, 0, 50, "unclear"),
        ("store", "S1", 4, 2, 50 - 20 * sqrt(5 / 4), 50 + 20 * sqrt(5 / 4), "unclear"),
        (
            "store",
            "S2",
            3,
            1,
            37.5 - 25 * sqrt(11 / 12),
            37.5 + 25 * sqrt(11 / 12),
            "unclear",
        ),
        ("store", "S3", 2, 0, 0, 100 / 3, "below"),
    ],
    "experience_cube": [
        (3, "Norland", None, None, 7, 16, 1090, 5, 3, 500 / 7),
        (3, "Sudland", None, None, 2, 5, 10, 0, 0, 0),
        (3, None, None, None, 1, 1, 500, 1, 1, 100),
        (4, None, "Phones", 2021, 2, 3, 1500, 4, 2, 200),
        (4, None, "Phones", 2022, 2, 0, 0, 1, 1, 50),
        (4, None, "Cables", 2022, 3, 10, 100, 1, 1, 100 / 3),
        (4, None, "Cables", None, 1, None, None, 0, 0, 0),
        (4, None, None, 2021, 1, 5, None, 0, 0, 0),
        (4, None, None, 2022, 1, 4, None, 0, 0, 0),
        (7, None, None, None, 10, 22, 1600, 6, 4, 60),
    ],
    "store_scorecard": [
        ("S1", "Norland", 4, 4, 1560, 1, "P1", 80, 30),
        ("S2", "Norland", 3, 1, -470, 3, "P1", None, None),
        ("S3", "Sudland", 2, 0, 10, 1, "P2", None, None),
        ("S4", "Norland", 0, 0, 0, 2, None, None, None),
    ],
    "segment_risk_scores": [
        ("category_name", "Phones", 4, 5, 3, 125, 65, 130),
        ("category_name", "Cables", 4, 1, 10, 25, -35, -70),
        ("product_name", "Alpha", 4, 5, 3, 125, 65, 130),
        ("product_name", "Beta", 4, 1, 10, 25, -35, -70),
        ("store_name", "Harbour", 7, 5, 16, 500 / 7, 80 / 7, 80 / sqrt(7)),
        ("country", "Norland", 7, 5, 16, 500 / 7, 80 / 7, 80 / sqrt(7)),
        ("price_segment", "500-999", 4, 5, None, 125, 65, 130),
        ("price_segment", "Under 500", 4, 1, None, 25, -35, -70),
        ("price_segment", None, 2, 0, None, 0, -60, -60 * sqrt(2)),
    ],
    "sale_claim_master": [
        ("R0", None, "Norland", None, "2021-02", None, None),
        ("R1", "W1", "Norland", 10, "2021-01", "500-999", "0-6 Months"),
        ("R1", "W2", "Norland", 30, "2021-01", "500-999", "0-6 Months"),
        ("R1", "W3", "Norland", 30, "2021-01", "500-999", "0-6 Months"),
        ("R2", "W4", "Norland", 210, "2021-02", "500-999", "0-6 Months"),
        ("R3", None, "Norland", None, "2022-01", "Under 500", None),
        ("R4", "W5", "Norland", -2, "2022-03", "Under 500", "0-6 Months"),
        ("R5", None, "Norland", None, "2022-03", "500-999", "12-18 Months"),
        ("R6", None, "Norland", None, None, "Under 500", None),
        ("R7", None, "Sudland", None, "2022-03", None, None),
        ("R8", None, "Sudland", None, "2022-01", "Under 500", None),
        ("R9", "W6", None, 5, "2022-03", "500-999", "12-18 Months"),
    ],
    # By the end of 2021 the portfolio had 4 claims on 3 sales, and in 2022 it had 2 on 6.
    "risk_screen_backtest": [
        (2021, "P1", 2, 4, (200 - 400 / 3) * sqrt(2), 1, 2, 1, 50 - 100 / 3)
    ],
    # From January to February 2021 the claim rate fell from 300% to 50%.
    "claim_rate_change_drivers": [
        (day("2021-02-01"), "C1", 1, 1, 1, 3, -100, -150),
        (day("2021-02-01"), None, 1, 0, 0, 0, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a future for each report's rows. The reports are small, so they run in parallel."""
    tables = {
        "stores": STORES,
        "categories": CATEGORIES,
        "products": PRODUCTS,
        "warranty": CLAIMS,
    }
    folder = write_dataset(
        tmp_path_factory.mktemp("by-hand"), store_sales=SALES.values(), **tables
    )
    queries_by_name = queries()

    def run_report(name: str) -> list[tuple]:
        result = queries_by_name[name](spark, folder, **OPTIONS.get(name, {}))
        return rows(RESULT_FILTERS[name](result) if name in RESULT_FILTERS else result)

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_report, name) for name in EXPECTED}


def normalise_rows(table_rows: list[tuple]) -> list[tuple]:
    def normalise_value(value):
        return round(float(value), 8) if isinstance(value, Decimal | float) else value

    return sorted(
        (tuple(map(normalise_value, row)) for row in table_rows),
        key=lambda row: [(v is None, v) for v in row],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_results(results, name):
    assert normalise_rows(results[name].result()) == normalise_rows(EXPECTED[name])

SELECT growth AS scenario_growth_pct,
    round_even(all_claims * (100 + growth) / 100, 0)::BIGINT AS adjusted_claims,
    round_even(100 * all_claims * (100 + growth) / nullif(all_sales, 0), 0) / 100 AS new_claim_rate_pct,
    round_even(all_claims * growth / 100, 0)::BIGINT AS incremental_claims
FROM (SELECT *, unnest([10, 20, 30]) AS growth FROM book)

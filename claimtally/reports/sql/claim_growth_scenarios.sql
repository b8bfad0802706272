SELECT all_sales AS total_sales, all_claims AS total_claims,
    (all_claims * 110 + 50) // 100 AS claims_under_10pct_growth,
    (all_claims * 120 + 50) // 100 AS claims_under_20pct_growth,
    (all_claims * 130 + 50) // 100 AS claims_under_30pct_growth,
    round((rate * 1.1)::DECIMAL(28, 10), 2)::DOUBLE AS claim_rate_10pct_growth,
    round((rate * 1.2)::DECIMAL(28, 10), 2)::DOUBLE AS claim_rate_20pct_growth,
    round((rate * 1.3)::DECIMAL(28, 10), 2)::DOUBLE AS claim_rate_30pct_growth
FROM book

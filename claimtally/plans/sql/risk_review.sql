SELECT all_sales AS total_sales, all_claims AS total_claims,
    round(rate::DECIMAL(28, 10), 2)::DOUBLE AS overall_claim_rate_pct,
    round(rate::DECIMAL(28, 10), 4)::DOUBLE AS overall_claim_rate_decimals
FROM book

SELECT all_sales AS total_sales, all_claims AS total_claims, rate AS overall_claim_rate_pct FROM book

SELECT strftime(sold_in, '%Y-%m') AS sale_month, count(*) AS sales_exposure, sum(n_claims)::BIGINT AS claims,
    100 * sum(n_claims) / count(*) AS claim_rate_pct,
    lag(claim_rate_pct) OVER (ORDER BY sold_in NULLS LAST) AS prev_claim_rate_pct,
    100 * (claim_rate_pct - prev_claim_rate_pct) / nullif(prev_claim_rate_pct, 0) AS month_over_month_change_pct
FROM facts
GROUP BY sold_in

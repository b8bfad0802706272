SELECT *,
    round((100 * claim_rate_pct / nullif(lag(claim_rate_pct) OVER by_month, 0) - 100)::DECIMAL(28, 10), 2)::DOUBLE
        AS mom_change_pct
FROM (
    SELECT sold_in AS month_start, count(*) AS sales_exposure, sum(n_claims)::BIGINT AS total_claims,
        round((100 * avg(n_claims))::DECIMAL(28, 10), 2)::DOUBLE AS claim_rate_pct
    FROM facts GROUP BY ALL
)
WINDOW by_month AS (ORDER BY month_start NULLS LAST)

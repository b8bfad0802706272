SELECT exact_stage AS lifecycle_stage, count(*) AS sales_exposure, sum(n_claims)::BIGINT AS total_claims,
    round((100 * avg(n_claims))::DECIMAL(28, 10), 2)::DOUBLE AS claim_rate_pct
FROM facts
WHERE exact_stage IS NOT NULL
GROUP BY ALL

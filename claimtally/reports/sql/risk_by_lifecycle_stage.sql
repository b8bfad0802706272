SELECT calendar_stage AS lifecycle_stage, count(*) AS sales_exposure, sum(n_claims)::BIGINT AS claims,
    100 * sum(n_claims) / count(*) AS claim_rate_pct
FROM facts
WHERE calendar_stage IS NOT NULL
GROUP BY ALL

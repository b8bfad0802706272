SELECT count(*) AS total_claims,
    coalesce(avg(100 * (delay <= 30)::INT), 0) AS within_30_days_pct,
    coalesce(avg(100 * (delay <= 90)::INT), 0) AS within_90_days_pct,
    coalesce(avg(100 * (delay <= 180)::INT), 0) AS within_180_days_pct,
    coalesce(avg(100 * (delay <= 365)::INT), 0) AS within_365_days_pct,
    coalesce(avg(delay), 0) AS avg_days_to_claim,
    coalesce(median(delay), 0)::DOUBLE AS median_days_to_claim
FROM pairs
WHERE delay >= 0

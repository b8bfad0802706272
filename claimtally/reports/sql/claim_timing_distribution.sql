SELECT count(*) AS total_claims,
    round((100 * avg((delay <= 30)::INT))::DECIMAL(28, 10), 2)::DOUBLE AS within_30_days_pct,
    round((100 * avg((delay <= 90)::INT))::DECIMAL(28, 10), 2)::DOUBLE AS within_90_days_pct,
    round((100 * avg((delay <= 180)::INT))::DECIMAL(28, 10), 2)::DOUBLE AS within_180_days_pct,
    round((100 * avg((delay <= 365)::INT))::DECIMAL(28, 10), 2)::DOUBLE AS within_365_days_pct,
    round(avg(delay)::DECIMAL(28, 10), 2)::DOUBLE AS avg_days_to_claim,
    median(delay)::DOUBLE AS median_days_to_claim
FROM pairs
WHERE delay >= 0

SELECT count(*) AS total_claims,
    round((100 * avg((delay <= 30)::INT))::DECIMAL(28, 10), 2)::DOUBLE AS within_30_days,
    round((100 * avg((delay <= 90)::INT))::DECIMAL(28, 10), 2)::DOUBLE AS within_90_days,
    round((100 * avg((delay <= 180)::INT))::DECIMAL(28, 10), 2)::DOUBLE AS within_180_days,
    round((100 * avg((delay <= 365)::INT))::DECIMAL(28, 10), 2)::DOUBLE AS within_365_days
FROM pairs
WHERE delay >= 0

SELECT product_id, count(*) AS total_claims, avg(100 * (delay <= 90)::INT) AS within_90_days_pct,
    avg(delay) AS avg_days, quantile_cont(delay, 0.25) AS p25_days, quantile_cont(delay, 0.5) AS median_days,
    quantile_cont(delay, 0.9) AS p90_days
FROM pairs
WHERE delay >= 0 AND has_product
GROUP BY ALL

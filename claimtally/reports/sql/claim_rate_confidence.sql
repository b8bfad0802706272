WITH counted AS (
    SELECT 'product' AS group_type, product_id AS group_id, count(*) AS n, count_if(n_claims > 0) AS k
    FROM facts WHERE has_product GROUP BY ALL
    UNION ALL
    SELECT 'store', store_id, count(*), count_if(n_claims > 0) FROM facts WHERE has_store GROUP BY ALL
),
limits AS (
    SELECT *, k / n AS p, 1.96 * sqrt(p * (1 - p) / n + 1.96 ^ 2 / (4 * n * n)) AS margin,
        (SELECT avg(100 * (n_claims > 0)::INT) FROM facts) AS overall
    FROM counted
)
SELECT group_type, group_id, n AS sales_exposure, k::BIGINT AS sales_with_claim,
    if(k = 0, 0, 100 * (p + 1.96 ^ 2 / (2 * n) - margin) / (1 + 1.96 ^ 2 / n)) AS lower_pct,
    if(k = n, 100, 100 * (p + 1.96 ^ 2 / (2 * n) + margin) / (1 + 1.96 ^ 2 / n)) AS upper_pct,
    CASE WHEN lower_pct > overall THEN 'above' WHEN upper_pct < overall THEN 'below' ELSE 'unclear' END AS verdict
FROM limits

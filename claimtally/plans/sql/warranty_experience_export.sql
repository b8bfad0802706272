WITH last_sales AS (
    SELECT DISTINCT ON (sale_id) * FROM sale_lines WHERE sale_id IS NOT NULL ORDER BY sale_id, place DESC
),
last_products AS (
    SELECT DISTINCT ON (product_id) * FROM product_lines WHERE product_id IS NOT NULL ORDER BY product_id, place DESC
),
last_claims AS (
    SELECT DISTINCT ON (claim_id) * FROM claim_lines WHERE claim_id IS NOT NULL ORDER BY claim_id, place DESC
),
named AS (
    SELECT product_name, (SELECT count(*) FROM last_claims c WHERE c.sale_id = s.sale_id) AS n_claims
    FROM last_sales s LEFT JOIN last_products USING (product_id)
),
overall AS (SELECT 100 * sum(n_claims) / count(*) FROM named)
SELECT product_name, count(*) AS sales_exposure, sum(n_claims)::BIGINT AS claims,
    100 * sum(n_claims) / count(*) AS claim_rate_pct,
    claim_rate_pct - (FROM overall) AS difference_from_portfolio_pct_points,
    (claim_rate_pct - (FROM overall)) * sqrt(count(*)) AS relative_risk_index
FROM named
GROUP BY product_name
HAVING sales_exposure >= 100
ORDER BY relative_risk_index DESC, sales_exposure DESC, product_name NULLS LAST
LIMIT 10

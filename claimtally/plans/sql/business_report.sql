WITH years AS (
    SELECT year(sale_date)::INT AS sale_year, sum(amount) AS revenue,
        row_number() OVER (ORDER BY sale_year DESC) AS recency
    FROM facts WHERE has_product AND sale_date IS NOT NULL GROUP BY sale_year
),
growth AS (
    SELECT 100 * max(revenue) FILTER (recency = 1) / nullif(max(revenue) FILTER (recency = 2), 0) - 100 FROM years
)
SELECT count(*) AS total_sales, sum(quantity)::BIGINT AS total_units_sold,
    sum(amount)::DECIMAL(38, 2) AS total_revenue,
    (SELECT count(*) FROM claims) AS total_warranty_claims,
    round((100 * (SELECT count(*) FROM claims) / nullif(total_sales, 0))::DECIMAL(28, 10), 2)::DOUBLE
        AS overall_warranty_claim_rate,
    (SELECT max(sale_year) FROM years) AS most_recent_year,
    round((FROM growth)::DECIMAL(28, 10), 2)::DOUBLE AS most_recent_yoy_revenue_growth_pct
FROM facts
WHERE has_product

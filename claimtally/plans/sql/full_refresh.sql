WITH loaded_sales AS (SELECT DISTINCT ON (sale_id) * FROM sound_sales ORDER BY sale_id, place DESC),
loaded_products AS (SELECT DISTINCT ON (product_id) * FROM sound_products ORDER BY product_id, place DESC),
loaded_claims AS (SELECT DISTINCT ON (claim_id) * FROM sound_claims ORDER BY claim_id, place DESC)
SELECT year(sale_date)::INT AS sale_year, count(*) AS transactions, sum(quantity)::BIGINT AS units_sold,
    sum(quantity::DECIMAL(20, 0) * price)::DECIMAL(38, 2) AS revenue,
    sum((SELECT count(*) FROM loaded_claims c WHERE c.sale_id = s.sale_id))::BIGINT AS claims
FROM loaded_sales s LEFT JOIN loaded_products USING (product_id)
GROUP BY sale_year

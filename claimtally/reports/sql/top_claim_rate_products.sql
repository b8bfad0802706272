SELECT product_id, product_name, count(*) AS total_sales, sum(n_claims)::BIGINT AS warranty_claims,
    round((100 * avg(n_claims))::DECIMAL(28, 10), 2)::DOUBLE AS warranty_claim_rate
FROM facts
WHERE has_product
GROUP BY product_id, product_name
HAVING total_sales >= 100
ORDER BY warranty_claim_rate DESC, product_id
LIMIT 10

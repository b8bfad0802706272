SELECT category_name, count(*) AS total_sales, sum(n_claims)::BIGINT AS warranty_claims,
    round((100 * avg(n_claims))::DECIMAL(28, 10), 2)::DOUBLE AS warranty_claim_rate
FROM facts
WHERE has_category
GROUP BY category_name

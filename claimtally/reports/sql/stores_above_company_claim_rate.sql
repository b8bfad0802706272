SELECT store_id, store_name, country, count(*) AS total_sales, sum(n_claims)::BIGINT AS warranty_claims,
    round((100 * avg(n_claims))::DECIMAL(28, 10), 2)::DOUBLE AS store_claim_rate,
    round((SELECT rate FROM book)::DECIMAL(28, 10), 2)::DOUBLE AS company_claim_rate
FROM facts
WHERE has_store
GROUP BY store_id, store_name, country
HAVING store_claim_rate > (SELECT rate FROM book)

SELECT store_id, count(*) AS sales_exposure, sum(n_claims)::BIGINT AS claims,
    fsum(cell_frequency) AS expected_claims, sum(n_claims) / nullif(expected_claims, 0) AS actual_to_expected
FROM (SELECT *, avg(n_claims) OVER (PARTITION BY product_id, year(sale_date)) AS cell_frequency FROM facts)
WHERE has_store
GROUP BY store_id
HAVING sales_exposure >= 100

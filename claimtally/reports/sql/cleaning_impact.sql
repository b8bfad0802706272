SELECT category_name, count(*) AS sales_exposure, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS revenue,
    sum(n_claims)::BIGINT AS claims,
    count(*) FILTER (clean) AS clean_sales,
    coalesce(sum(amount) FILTER (clean), 0)::DECIMAL(38, 2) AS clean_revenue,
    coalesce(sum(n_claims - early_claims) FILTER (clean), 0)::BIGINT AS clean_claims
FROM (
    SELECT *,
        has_store AND quantity > 0 AND price > 0
            AND (sale_date < launch_date OR sale_date > DATE '2025-10-15') IS NOT TRUE AS clean,
        (SELECT count(*) FROM pairs WHERE pairs.sale_id = facts.sale_id AND delay < 0) AS early_claims
    FROM facts
)
GROUP BY category_name

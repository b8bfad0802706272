WITH trade AS (
    SELECT store_id, count(*) AS sold, sum(n_claims) AS claimed, sum(amount) AS taken FROM facts GROUP BY ALL
),
best_sellers AS (
    SELECT store_id, product_id AS top_product_id FROM facts WHERE has_product GROUP BY store_id, product_id
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, product_id) = 1
),
delays AS (SELECT store_id, median(delay)::DOUBLE AS median_days_to_claim FROM pairs WHERE delay >= 0 GROUP BY ALL)
SELECT store_id, country, coalesce(sold, 0) AS sales_exposure, coalesce(claimed, 0)::BIGINT AS claims,
    coalesce(taken, 0)::DECIMAL(38, 2) AS revenue,
    (rank() OVER (PARTITION BY country ORDER BY revenue DESC))::INT AS revenue_rank,
    top_product_id,
    if(sold >= 100, (100 * claimed / sold - (SELECT rate FROM book)) * sqrt(sold), NULL) AS relative_risk_index,
    median_days_to_claim
FROM stores
LEFT JOIN trade USING (store_id)
LEFT JOIN best_sellers USING (store_id)
LEFT JOIN delays USING (store_id)

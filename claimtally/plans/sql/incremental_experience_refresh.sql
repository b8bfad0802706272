SELECT sold_in AS sale_month, product_id, count(*) AS sales_exposure,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold, sum(n_claims)::BIGINT AS claims
FROM facts
GROUP BY ALL

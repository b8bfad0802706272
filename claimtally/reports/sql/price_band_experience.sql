SELECT ['Under 500', '500-999', '1000-1499', '1500+'][price_step] AS price_segment, count(*) AS total_sales,
    sum(quantity)::BIGINT AS total_units_sold, sum(n_claims)::BIGINT AS total_claims,
    round((100 * avg(n_claims))::DECIMAL(28, 10), 2)::DOUBLE AS claim_rate_pct
FROM facts
WHERE has_product
GROUP BY ALL

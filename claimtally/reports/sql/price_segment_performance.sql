SELECT ['Under $500', '$500-$999', '$1,000-$1,499', '$1,500+'][
        1 + least(3, greatest(0, floor(coalesce(products.price, 1500) / 500)))::INT
    ] AS price_segment,
    count(DISTINCT product_id) AS product_count,
    round((coalesce(sum(quantity), 0) / product_count)::DECIMAL(28, 10), 2)::DOUBLE AS avg_units_sold,
    coalesce(sum(n_claims), 0)::BIGINT AS warranty_claims,
    round((100 * avg(n_claims))::DECIMAL(28, 10), 2)::DOUBLE AS warranty_claim_rate
FROM products LEFT JOIN facts USING (product_id)
GROUP BY price_segment

SELECT country, product_id, product_name, sum(quantity)::BIGINT AS total_units_sold,
    (row_number() OVER (PARTITION BY country ORDER BY total_units_sold DESC NULLS FIRST, product_id))::INT
        AS product_rank
FROM facts
WHERE has_store AND has_product
GROUP BY country, product_id, product_name
QUALIFY product_rank <= 3

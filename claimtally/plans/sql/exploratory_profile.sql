SELECT (SELECT count(*) FROM stores) AS total_stores,
    (SELECT count(*) FROM categories) AS total_categories,
    (SELECT count(*) FROM products) AS total_products,
    count(*) AS total_transactions,
    (SELECT count(*) FROM warranty) AS total_warranty_claims,
    (SELECT min(price) FROM products) AS minimum_price,
    (SELECT max(price) FROM products) AS maximum_price,
    round((SELECT avg(price) FROM products)::DECIMAL(28, 10), 2)::DOUBLE AS average_price,
    sum(quantity)::BIGINT AS total_units_sold,
    round(avg(quantity)::DECIMAL(28, 10), 2)::DOUBLE AS avg_units_per_transaction
FROM store_sales

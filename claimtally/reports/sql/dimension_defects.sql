SELECT 'invalid_price' AS check_name, product_id AS record_id, product_name AS record_name,
    (SELECT count(*) FROM sales WHERE sales.product_id = p.product_id) AS affected_sales
FROM products p WHERE coalesce(price, 0) <= 0
UNION ALL
SELECT 'product_missing_category', product_id, product_name,
    (SELECT count(*) FROM sales WHERE sales.product_id = p.product_id)
FROM products p WHERE category_id IS NULL
UNION ALL
SELECT 'store_missing_location', store_id, store_name,
    (SELECT count(*) FROM sales WHERE sales.store_id = st.store_id)
FROM stores st WHERE city || country IS NULL

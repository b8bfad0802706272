SELECT category_name, count(product_id) AS product_count
FROM categories LEFT JOIN products USING (category_id)
GROUP BY ALL

WITH newest AS (
    SELECT DISTINCT ON (product_id) product_id, product_name, category_id, launch_date, price
    FROM product_lines WHERE problem IS NULL ORDER BY product_id, place DESC
),
changed AS (SELECT * FROM newest EXCEPT SELECT * FROM products),
merged AS (
    SELECT *, if(product_id IN (SELECT product_id FROM products), 'updated', 'inserted') AS merge_action
    FROM changed
    UNION ALL
    SELECT *, 'unchanged' FROM products ANTI JOIN changed USING (product_id)
),
sold AS (SELECT product_id, sum(quantity) AS units FROM sales GROUP BY ALL)
SELECT merged.*, products.price AS old_price, coalesce(units, 0)::BIGINT AS units_sold,
    (units_sold::DECIMAL(20, 0) * (merged.price - products.price))::DECIMAL(38, 2) AS revenue_change
FROM merged LEFT JOIN products USING (product_id) LEFT JOIN sold USING (product_id)

SELECT * FROM (VALUES
    ('duplicate_sale_id', (SELECT count(*) FROM (SELECT 1 FROM store_sales GROUP BY sale_id HAVING count(*) > 1))),
    ('duplicate_claim_id', (SELECT count(*) FROM (SELECT 1 FROM warranty GROUP BY claim_id HAVING count(*) > 1))),
    ('sale_without_store', (SELECT count(*) FROM store_sales ANTI JOIN stores USING (store_id))),
    ('sale_without_product', (SELECT count(*) FROM store_sales ANTI JOIN products USING (product_id))),
    ('claim_without_sale', (SELECT count(*) FROM warranty ANTI JOIN store_sales USING (sale_id))),
    ('invalid_quantity', (SELECT count(*) FROM store_sales WHERE coalesce(quantity, 0) <= 0)),
    ('invalid_price', (SELECT count(*) FROM products WHERE coalesce(price, 0) <= 0)),
    ('claim_before_sale', (SELECT count(*) FROM pairs WHERE delay < 0)),
    ('sale_before_launch', (
        SELECT count(*) FROM store_sales JOIN products USING (product_id) WHERE sale_date < launch_date
    )),
    ('store_missing_location', (SELECT count(*) FROM stores WHERE city || country IS NULL)),
    ('product_missing_category', (SELECT count(*) - count(category_id) FROM products)),
    ('future_sale', (SELECT count(*) FROM store_sales WHERE sale_date > DATE '2025-10-15'))
) AS checks (check_name, violations)

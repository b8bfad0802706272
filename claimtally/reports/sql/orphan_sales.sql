SELECT *,
    NOT EXISTS (FROM stores WHERE stores.store_id = s.store_id) AS missing_store,
    NOT EXISTS (FROM products WHERE products.product_id = s.product_id) AS missing_product
FROM store_sales s
WHERE missing_store OR missing_product

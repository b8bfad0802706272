SELECT sale_id, sale_date, product_id, launch_date
FROM store_sales JOIN products USING (product_id)
WHERE sale_date < launch_date

SELECT * FROM store_sales WHERE coalesce(quantity, 0) < 1

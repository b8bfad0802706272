SELECT * FROM store_sales WHERE sale_date > DATE '2025-10-15'

SELECT * FROM warranty ANTI JOIN store_sales USING (sale_id)

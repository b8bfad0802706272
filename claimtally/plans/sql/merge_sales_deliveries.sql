WITH newest AS (
    SELECT DISTINCT ON (sale_id) sale_id, sale_date, store_id, product_id, quantity
    FROM sale_lines WHERE problem IS NULL ORDER BY sale_id, place DESC
),
changed AS (SELECT * FROM newest EXCEPT SELECT * FROM sales)
SELECT *, if(sale_id IN (SELECT sale_id FROM sales), 'updated', 'inserted') AS merge_action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM sales ANTI JOIN changed USING (sale_id)

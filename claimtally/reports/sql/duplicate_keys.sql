SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'store_sales' AS table_name, sale_id AS key_value FROM store_sales
    UNION ALL SELECT 'warranty', claim_id FROM warranty
)
GROUP BY ALL
HAVING row_count > 1

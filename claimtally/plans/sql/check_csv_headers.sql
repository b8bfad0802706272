WITH files AS (
    SELECT source_table, file_name, max(line_text) FILTER (line_no = 1) AS first_line,
        count(*) FILTER (is_data) AS data_lines, count(*) FILTER (is_data AND cells IS NULL) AS malformed_lines
    FROM delivered GROUP BY source_table, file_name
)
SELECT source_table, file_name,
    array_to_string(
        list_transform(
            string_split(first_line, ','),
            lambda name: replace(lower(regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' ', '_')
        ),
        ','
    ) AS header,
    header IS NOT DISTINCT FROM CASE source_table
        WHEN 'stores_csv' THEN 'store_id,store_name,city,country'
        WHEN 'categories_csv' THEN 'category_id,category_name'
        WHEN 'products_csv' THEN 'product_id,product_name,category_id,launch_date,price'
        WHEN 'sales_csv' THEN 'sale_id,sale_date,store_id,product_id,quantity'
        WHEN 'warranty_csv' THEN 'claim_id,claim_date,sale_id,repair_status'
    END AS header_ok,
    data_lines, malformed_lines
FROM files

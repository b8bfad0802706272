WITH valid AS (
    SELECT source_table, file_name, line_no, list(readable ORDER BY nth) AS v
    FROM named_values GROUP BY ALL
    HAVING count(source_position) = count(*) AND count(cell) = count(readable) AND v[1] IS NOT NULL
),
offered AS (
    SELECT * FROM valid
    UNION ALL SELECT 'stores_csv', NULL, 0, [store_id, store_name, city, country] FROM stores
    UNION ALL SELECT 'categories_csv', NULL, 0, [category_id, category_name] FROM categories
    UNION ALL SELECT 'products_csv', NULL, 0, [product_id, NULL, category_id, NULL, price::VARCHAR] FROM products
    UNION ALL SELECT 'sales_csv', NULL, 0, [sale_id, NULL, store_id, product_id, quantity::VARCHAR] FROM sales
    UNION ALL SELECT 'warranty_csv', NULL, 0, [claim_id, NULL, sale_id] FROM claims
),
updated AS MATERIALIZED (
    SELECT DISTINCT ON (source_table, v[1]) source_table, v FROM offered ORDER BY file_name DESC NULLS LAST, line_no DESC
),
both_states AS (
    SELECT false AS is_after, country, category_name, n_claims, amount FROM facts
    UNION ALL
    SELECT true, st.v[4], c.v[2], coalesce(w.n, 0), s.v[5]::DECIMAL(20, 0) * p.v[5]::DECIMAL(10, 2)
    FROM (FROM updated WHERE source_table = 'sales_csv') s
    LEFT JOIN (FROM updated WHERE source_table = 'stores_csv') st ON st.v[1] = s.v[3]
    LEFT JOIN (FROM updated WHERE source_table = 'products_csv') p ON p.v[1] = s.v[4]
    LEFT JOIN (FROM updated WHERE source_table = 'categories_csv') c ON c.v[1] = p.v[3]
    LEFT JOIN (SELECT v[3] AS id, count(*) AS n FROM updated WHERE source_table = 'warranty_csv' GROUP BY id) w ON w.id = s.v[1]
)
SELECT country, category_name, count(*) FILTER (NOT is_after) AS sales_before, count(*) FILTER (is_after) AS sales_after,
    coalesce(sum(n_claims) FILTER (NOT is_after), 0)::BIGINT AS claims_before,
    coalesce(sum(n_claims) FILTER (is_after), 0)::BIGINT AS claims_after,
    coalesce(sum(amount) FILTER (NOT is_after), 0)::DECIMAL(38, 2) AS revenue_before,
    coalesce(sum(amount) FILTER (is_after), 0)::DECIMAL(38, 2) AS revenue_after
FROM both_states GROUP BY ALL

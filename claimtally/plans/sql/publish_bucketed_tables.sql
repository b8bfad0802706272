SELECT * FROM (VALUES
    ('stores', (SELECT count(*) FROM stores)),
    ('categories', (SELECT count(*) FROM categories)),
    ('products', (SELECT count(*) FROM products)),
    ('store_sales', (SELECT count(*) FROM sales)),
    ('warranty', (SELECT count(*) FROM claims))
) AS counts (table_name, record_count)

SELECT * FROM (VALUES
    ('stores', (SELECT count(*) FROM stores)),
    ('categories', (SELECT count(*) FROM categories)),
    ('products', (SELECT count(*) FROM products)),
    ('store_sales', (SELECT count(*) FROM store_sales)),
    ('warranty', (SELECT count(*) FROM warranty))
) AS counts (table_name, record_count)

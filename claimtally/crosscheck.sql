WITH sales AS (SELECT DISTINCT * FROM store_sales),

claims AS (SELECT DISTINCT * FROM warranty),

-- One row per sale, with all that is known about it.
facts AS (
    SELECT s.*, store_name, city, country, product_name, p.category_id, launch_date, price, category_name,
        st.store_id IS NOT NULL AS has_store,
        p.product_id IS NOT NULL AS has_product,
        c.category_id IS NOT NULL AS has_category,
        quantity::DECIMAL(20, 0) * price AS amount,
        date_trunc('month', sale_date)::DATE AS sold_in,
        date_diff('month', launch_date, sale_date) AS calendar_age,
        CASE
            WHEN sale_date >= launch_date + INTERVAL 18 MONTH THEN '18+ Months'
            WHEN sale_date >= launch_date + INTERVAL 12 MONTH THEN '12-18 Months'
            WHEN sale_date >= launch_date + INTERVAL 6 MONTH THEN '6-12 Months'
            WHEN sale_date >= launch_date THEN '0-6 Months'
        END AS exact_stage,
        CASE
            WHEN calendar_age >= 18 THEN '18+ Months'
            WHEN calendar_age >= 12 THEN '12-18 Months'
            WHEN calendar_age >= 6 THEN '6-12 Months'
            WHEN calendar_age >= -1 THEN '0-6 Months'
        END AS calendar_stage,
        1 + least(3, greatest(0, floor(coalesce(price, 1500) / 500)))::INT AS price_step,
        CASE WHEN price >= 0 THEN ['Under 500', '500-999', '1000-1499', '1500+'][price_step] END AS strict_segment,
        (SELECT count(*) FROM claims WHERE claims.sale_id = s.sale_id) AS n_claims
    FROM sales s
    LEFT JOIN stores st ON st.store_id = s.store_id
    LEFT JOIN products p ON p.product_id = s.product_id
    LEFT JOIN categories c ON c.category_id = p.category_id
),

book AS (
    SELECT count(*) AS all_sales, coalesce(sum(n_claims), 0)::BIGINT AS all_claims,
        100 * all_claims / nullif(all_sales, 0) AS rate
    FROM facts
),

-- One row per claim that has a sale.
pairs AS (
    SELECT *, date_diff('day', sale_date, claim_date) AS delay FROM claims JOIN facts USING (sale_id)
),

-- Every delivered line. cells is null where the quoting or the number of fields is wrong.
delivered AS (
    SELECT *, line_no > 1 AND line_text <> '' AS is_data,
        CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*)){' || width || '}') THEN
            list_transform(
                regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
                lambda cell: nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
            )
        END AS cells,
        list_transform(cells, lambda cell: CASE
            WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') THEN try_strptime(cell, '%Y-%m-%d')
            WHEN regexp_full_match(cell, '\d\d-\d\d-\d{4}') THEN try_strptime(cell, '%d-%m-%Y')
            WHEN regexp_full_match(cell, '\d\d/\d\d/\d{4}') THEN try_strptime(cell, '%d/%m/%Y')
        END::DATE) AS dates
    FROM (
        SELECT 'stores_csv' AS source_table, 4 AS width, * FROM stores_csv
        UNION ALL SELECT 'categories_csv', 2, * FROM categories_csv
        UNION ALL SELECT 'products_csv', 5, * FROM products_csv
        UNION ALL SELECT 'sales_csv', 5, * FROM sales_csv
        UNION ALL SELECT 'warranty_csv', 4, * FROM warranty_csv
    )
),

data_lines AS (
    SELECT *, (file_name, line_no) AS place,
        CASE WHEN cells IS NULL THEN 'malformed' WHEN cells[1] IS NULL THEN 'missing_key' END AS unusable
    FROM delivered WHERE is_data
),

store_lines AS (
    SELECT place, cells[1] AS store_id,
        coalesce(unusable, CASE
            WHEN length(cells[1]) > 10 OR length(cells[2]) > 30 OR length(cells[3]) > 30 OR length(cells[4]) > 30
            THEN 'too_long'
        END) AS problem
    FROM data_lines WHERE source_table = 'stores_csv'
),

category_lines AS (
    SELECT place, cells[1] AS category_id,
        coalesce(unusable, CASE WHEN length(cells[1]) > 10 OR length(cells[2]) > 30 THEN 'too_long' END) AS problem
    FROM data_lines WHERE source_table = 'categories_csv'
),

product_lines AS (
    SELECT place, cells[1] AS product_id, cells[2] AS product_name, cells[3] AS category_id,
        dates[4] AS launch_date,
        if(regexp_full_match(cells[5], '-?\d{1,8}(\.\d\d?)?'), try_cast(cells[5] AS DECIMAL(10, 2)), NULL) AS price,
        coalesce(unusable, CASE
            WHEN length(cells[1]) > 10 OR length(cells[2]) > 35 OR length(cells[3]) > 10 THEN 'too_long'
            WHEN cells[4] IS NOT NULL AND launch_date IS NULL THEN 'bad_date'
            WHEN cells[5] IS NOT NULL AND price IS NULL THEN 'bad_price'
        END) AS problem
    FROM data_lines WHERE source_table = 'products_csv'
),

sale_lines AS (
    SELECT file_name, place, cells[1] AS sale_id, dates[2] AS sale_date, cells[3] AS store_id,
        cells[4] AS product_id,
        if(regexp_full_match(cells[5], '-?\d+'), try_cast(cells[5] AS INT), NULL) AS quantity,
        coalesce(unusable, CASE
            WHEN length(cells[1]) > 10 OR length(cells[3]) > 10 OR length(cells[4]) > 10 THEN 'too_long'
            WHEN cells[2] IS NOT NULL AND sale_date IS NULL THEN 'bad_date'
            WHEN cells[5] IS NOT NULL AND quantity IS NULL THEN 'bad_quantity'
        END) AS problem
    FROM data_lines WHERE source_table = 'sales_csv'
),

claim_lines AS (
    SELECT file_name, place, cells[1] AS claim_id, dates[2] AS claim_date, cells[3] AS sale_id,
        cells[4] AS repair_status,
        coalesce(unusable, CASE
            WHEN length(cells[1]) > 10 OR length(cells[3]) > 10 OR length(cells[4]) > 20 THEN 'too_long'
            WHEN cells[2] IS NOT NULL AND claim_date IS NULL THEN 'bad_date'
        END) AS problem
    FROM data_lines WHERE source_table = 'warranty_csv'
),

-- The valid lines whose foreign keys hold, before repeated keys are settled.
sound_stores AS (SELECT * FROM store_lines WHERE problem IS NULL),

sound_categories AS (SELECT * FROM category_lines WHERE problem IS NULL),

sound_products AS (
    SELECT * FROM product_lines
    WHERE problem IS NULL AND (category_id IS NULL OR category_id IN (SELECT category_id FROM sound_categories))
),

sound_sales AS (
    SELECT * FROM sale_lines
    WHERE problem IS NULL
        AND (store_id IS NULL OR store_id IN (SELECT store_id FROM sound_stores))
        AND (product_id IS NULL OR product_id IN (SELECT product_id FROM sound_products))
),

sound_claims AS (
    SELECT * FROM claim_lines
    WHERE problem IS NULL AND (sale_id IS NULL OR sale_id IN (SELECT sale_id FROM sound_sales))
),

-- Reading by header name. A column's kind is its declared length, or else its type.
declared AS (
    SELECT source_table, unnest(names) AS column_name, unnest(kinds) AS kind, generate_subscripts(names, 1) AS nth
    FROM (VALUES
        ('stores_csv', ['store_id', 'store_name', 'city', 'country'], ['10', '30', '30', '30']),
        ('categories_csv', ['category_id', 'category_name'], ['10', '30']),
        ('products_csv', ['product_id', 'product_name', 'category_id', 'launch_date', 'price'], ['10', '35', '10', 'date', 'price']),
        ('sales_csv', ['sale_id', 'sale_date', 'store_id', 'product_id', 'quantity'], ['10', 'date', '10', '10', 'int']),
        ('warranty_csv', ['claim_id', 'claim_date', 'sale_id', 'repair_status'], ['10', 'date', '10', '20'])
    ) AS layouts(source_table, names, kinds)
),

cut_lines AS (
    SELECT source_table, file_name, line_no, is_data,
        CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN
            list_transform(
                regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
                lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
            )
        END AS cells
    FROM delivered
),

file_columns AS (
    SELECT *, len(header) AS width,
        list_position(
            list_transform(header, lambda name: replace(lower(regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' ', '_')),
            column_name
        ) AS source_position
    FROM (SELECT source_table, file_name, max(cells) FILTER (line_no = 1) AS header FROM cut_lines GROUP BY ALL)
    JOIN declared USING (source_table)
),

named_values AS (
    SELECT source_table, file_name, line_no, column_name, nth, source_position, nullif(cells[source_position], '') AS cell,
        CASE
            WHEN kind = 'date' THEN CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d|\d\d[-/]\d\d[-/]\d{4}') THEN
                if(cell[5] = '-', try_strptime(cell, '%Y-%m-%d'), try_strptime(cell, ['%d-%m-%Y', '%d/%m/%Y']))::DATE::VARCHAR
            END
            WHEN kind = 'int' THEN if(regexp_full_match(cell, '-?\d+'), try_cast(cell AS INT)::VARCHAR, NULL)
            WHEN kind = 'price' THEN if(regexp_full_match(cell, '-?\d{1,8}(\.\d\d?)?'), cell, NULL)
            WHEN length(cell) <= try_cast(kind AS INT) THEN cell
        END AS readable,
        kind
    FROM cut_lines JOIN file_columns USING (source_table, file_name)
    WHERE is_data AND len(cells) = width
)

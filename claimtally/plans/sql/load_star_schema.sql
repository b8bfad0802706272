WITH judged AS (
    SELECT 'stores' AS table_name, l.problem, place, sound.store_id AS sound_key
    FROM store_lines l LEFT JOIN sound_stores sound USING (place)
    UNION ALL SELECT 'categories', l.problem, place, sound.category_id
    FROM category_lines l LEFT JOIN sound_categories sound USING (place)
    UNION ALL SELECT 'products', l.problem, place, sound.product_id
    FROM product_lines l LEFT JOIN sound_products sound USING (place)
    UNION ALL SELECT 'store_sales', l.problem, place, sound.sale_id
    FROM sale_lines l LEFT JOIN sound_sales sound USING (place)
    UNION ALL SELECT 'warranty', l.problem, place, sound.claim_id
    FROM claim_lines l LEFT JOIN sound_claims sound USING (place)
)
SELECT table_name, outcome, count(*) AS line_count
FROM (
    SELECT table_name, CASE
        WHEN problem IN ('malformed', 'missing_key') THEN problem
        WHEN problem IS NOT NULL THEN 'bad_value'
        WHEN sound_key IS NULL THEN 'unknown_parent'
        WHEN row_number() OVER (PARTITION BY table_name, sound_key ORDER BY place DESC) > 1 THEN 'duplicate_key'
        ELSE 'loaded'
    END AS outcome
    FROM judged
)
GROUP BY ALL

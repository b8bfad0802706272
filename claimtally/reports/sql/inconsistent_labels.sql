SELECT column_name, spelling, trim(regexp_replace(lower(nfc_normalize(spelling)), ' +', ' ', 'g'), ' ') AS normal_form,
    count(*) AS row_count,
    first(spelling) OVER (PARTITION BY column_name, normal_form ORDER BY row_count DESC, spelling) AS preferred_spelling
FROM (
    SELECT 'country' AS column_name, country AS spelling FROM stores
    UNION ALL SELECT 'city', city FROM stores
    UNION ALL SELECT 'product_name', product_name FROM products
    UNION ALL SELECT 'category_name', category_name FROM categories
    UNION ALL SELECT 'repair_status', repair_status FROM warranty
)
WHERE spelling IS NOT NULL
GROUP BY column_name, spelling
QUALIFY count(*) OVER (PARTITION BY column_name, normal_form) > 1

WITH bad_sales AS (
    SELECT sale_id, concat_ws(',',
        if(has_store, NULL, 'unknown_store'),
        if(has_product, NULL, 'unknown_product'),
        if(quantity > 0, NULL, 'invalid_quantity'),
        if(sale_date < launch_date, 'before_launch', NULL),
        if(sale_date > DATE '2025-10-15', 'future_date', NULL)
    ) AS reasons
    FROM facts WHERE reasons <> ''
)
SELECT 'sale' AS record_type, sale_id AS record_id, reasons FROM bad_sales
UNION ALL
SELECT 'claim', claim_id, concat_ws(',',
    if(sales.sale_id IS NULL, 'unknown_sale', NULL),
    if(claim_date < sale_date, 'before_sale', NULL),
    if(bad_sales.sale_id IS NULL, NULL, 'sale_quarantined')
) AS claim_reasons
FROM claims
LEFT JOIN sales ON sales.sale_id = claims.sale_id
LEFT JOIN bad_sales ON bad_sales.sale_id = claims.sale_id
WHERE claim_reasons <> ''

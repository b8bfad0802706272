SELECT store_id, count(*) AS rows_seen,
    count(*) FILTER (no_store) AS unknown_store,
    count(*) FILTER (no_product) AS unknown_product,
    count(*) FILTER (no_units) AS invalid_quantity,
    count(*) FILTER (too_early) AS before_launch,
    count(*) FILTER (too_late) AS future_date,
    count(*) FILTER (no_store OR no_product OR no_units OR too_early OR too_late) AS bad_rows
FROM (
    SELECT s.store_id, st.store_id IS NULL AS no_store, p.product_id IS NULL AS no_product,
        coalesce(quantity, 0) <= 0 AS no_units, sale_date < launch_date AS too_early,
        sale_date > DATE '2025-10-15' AS too_late
    FROM store_sales s
    LEFT JOIN stores st ON st.store_id = s.store_id
    LEFT JOIN products p ON p.product_id = s.product_id
)
GROUP BY store_id

WITH sold AS (
    SELECT country, store_id, store_name, sum(quantity)::BIGINT AS total_units_sold
    FROM facts WHERE has_store GROUP BY ALL
)
SELECT *, (
    SELECT 1 + count(*) FROM sold rival
    WHERE rival.country IS NOT DISTINCT FROM sold.country
        AND coalesce(rival.total_units_sold, 1e30) > coalesce(sold.total_units_sold, 1e30)
)::INT AS sales_rank
FROM sold

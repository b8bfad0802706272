SELECT *,
    (sum(monthly_units) OVER by_month)::BIGINT AS running_total_units,
    lag(monthly_units) OVER by_month AS previous_month_units,
    round((100 * monthly_units / nullif(previous_month_units, 0) - 100)::DECIMAL(28, 10), 2)::DOUBLE
        AS mom_growth_percentage
FROM (
    SELECT store_id, store_name, sold_in AS sales_month, sum(quantity)::BIGINT AS monthly_units
    FROM facts
    WHERE has_store AND sale_date >= (SELECT max(sale_date) FROM sales) - INTERVAL 4 YEAR
    GROUP BY ALL
)
WINDOW by_month AS (PARTITION BY store_id ORDER BY sales_month)

SELECT store_id, store_name, year(sale_date)::INT AS sales_year, sum(quantity)::BIGINT AS units_sold,
    lag(units_sold) OVER (PARTITION BY store_id ORDER BY sales_year NULLS LAST) AS previous_year_units,
    round((100 * units_sold / nullif(previous_year_units, 0) - 100)::DECIMAL(28, 10), 2)::DOUBLE
        AS yoy_growth_percentage
FROM facts
WHERE has_store
GROUP BY store_id, store_name, sales_year

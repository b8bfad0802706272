SELECT *, CASE
    WHEN rank() OVER (same_year ORDER BY units_sold DESC NULLS FIRST) = 1 THEN 'Best Month'
    WHEN rank() OVER (same_year ORDER BY units_sold NULLS LAST) = 1 THEN 'Worst Month'
END AS month_performance
FROM (
    SELECT country, year(sale_date)::INT AS sales_year, month(sale_date)::INT AS sales_month,
        sum(quantity)::BIGINT AS units_sold
    FROM facts WHERE has_store GROUP BY ALL
)
WINDOW same_year AS (PARTITION BY country, sales_year)
QUALIFY month_performance IS NOT NULL

WITH sold AS (
    SELECT store_id, sold_in AS sales_month, sum(quantity) AS units
    FROM facts WHERE has_store AND sale_date BETWEEN DATE '2020-01-01' AND DATE '2025-10-15' GROUP BY ALL
),
grid AS (
    SELECT store_id,
        unnest(generate_series(min(sales_month), DATE '2025-10-01', INTERVAL 1 MONTH))::DATE AS sales_month
    FROM sold GROUP BY store_id
)
SELECT store_id, sales_month, coalesce(units, 0)::BIGINT AS monthly_units,
    (sum(monthly_units) OVER (by_month ROWS 11 PRECEDING))::BIGINT AS rolling_12_month_units,
    100 * (monthly_units - lag(units, 1) OVER by_month) / nullif(lag(units, 1) OVER by_month, 0) AS mom_growth_pct,
    100 * (monthly_units - lag(units, 12) OVER by_month) / nullif(lag(units, 12) OVER by_month, 0) AS yoy_growth_pct
FROM grid LEFT JOIN sold USING (store_id, sales_month)
WINDOW by_month AS (PARTITION BY store_id ORDER BY sales_month)

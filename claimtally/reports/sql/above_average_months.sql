SELECT DISTINCT country, month_number, round(own_mean::DECIMAL(28, 10), 2)::DOUBLE AS avg_monthly_units,
    round(country_mean::DECIMAL(28, 10), 2)::DOUBLE AS country_avg_monthly_sales
FROM (
    SELECT country, month(sold_in)::INT AS month_number,
        avg(sum(quantity)) OVER (PARTITION BY country, month(sold_in)) AS own_mean,
        avg(sum(quantity)) OVER (PARTITION BY country) AS country_mean
    FROM facts WHERE country IS NOT NULL AND quantity IS NOT NULL
    GROUP BY country, sold_in
)
WHERE own_mean > country_mean

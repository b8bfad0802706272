SELECT country, month_number, count(*) AS sales_exposure, sum(n_claims)::BIGINT AS claims,
    100 * sum(n_claims) / count(*) AS claim_rate_pct,
    if(count(*) >= 100, claim_rate_pct / nullif(country_rate, 0), NULL) AS seasonal_index
FROM (
    SELECT *, month(sale_date)::INT AS month_number, avg(100 * n_claims) OVER (PARTITION BY country) AS country_rate
    FROM facts WHERE has_store AND sale_date IS NOT NULL
)
GROUP BY country, month_number, country_rate

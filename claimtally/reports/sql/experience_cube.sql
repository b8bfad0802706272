SELECT grouping(country, category_name, sale_year)::INT AS total_level, country, category_name, sale_year,
    count(*) AS sales_exposure, sum(quantity)::BIGINT AS units_sold, sum(amount)::DECIMAL(38, 2) AS revenue,
    sum(n_claims)::BIGINT AS claims, sum(sign(n_claims))::BIGINT AS sales_with_claim,
    100 * sum(n_claims) / count(*) AS claim_rate_pct
FROM (SELECT *, year(sale_date)::INT AS sale_year FROM facts)
GROUP BY CUBE (country, category_name, sale_year)
HAVING sales_exposure > 0

SELECT year(sale_date)::INT AS sale_year, count(*) AS transactions, sum(quantity)::BIGINT AS units_sold,
    sum(amount)::DECIMAL(38, 2) AS revenue, sum(n_claims)::BIGINT AS claims
FROM facts
GROUP BY ALL

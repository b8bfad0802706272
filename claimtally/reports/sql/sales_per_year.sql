SELECT year(sale_date)::INT AS sale_year, count(*) AS transactions, sum(quantity)::BIGINT AS units_sold
FROM store_sales
GROUP BY ALL

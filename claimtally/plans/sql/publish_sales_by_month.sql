SELECT store_id, count(*) AS transactions, sum(quantity)::BIGINT AS units_sold
FROM sales
WHERE year(sale_date) >= 2023
GROUP BY ALL

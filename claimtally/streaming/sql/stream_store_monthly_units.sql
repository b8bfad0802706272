SELECT store_id, sold_in AS sales_month, count(*) AS transactions, sum(quantity)::BIGINT AS units_sold,
    sum(amount)::DECIMAL(38, 2) AS revenue
FROM facts
WHERE has_store AND sale_date IS NOT NULL
GROUP BY ALL

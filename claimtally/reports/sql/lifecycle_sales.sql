SELECT exact_stage AS lifecycle_stage, count(DISTINCT product_id) AS products, count(*) AS sales_transactions,
    sum(quantity)::BIGINT AS total_units_sold,
    round(avg(quantity)::DECIMAL(28, 10), 2)::DOUBLE AS avg_units_per_transaction
FROM facts
WHERE exact_stage IS NOT NULL
GROUP BY ALL

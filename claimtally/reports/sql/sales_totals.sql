SELECT count(*) AS total_transactions, sum(quantity)::BIGINT AS total_units_sold,
    round(avg(quantity)::DECIMAL(28, 10), 2)::DOUBLE AS avg_units_per_transaction
FROM store_sales

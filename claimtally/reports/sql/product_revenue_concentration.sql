SELECT *, (row_number() OVER by_revenue)::INT AS revenue_rank,
    100 * (sum(revenue) OVER by_revenue)::DOUBLE / sum(revenue) OVER (PARTITION BY country) AS cumulative_share_pct
FROM (
    SELECT country, product_id, sum(amount)::DECIMAL(38, 2) AS revenue
    FROM facts WHERE has_store AND quantity > 0 AND price > 0 GROUP BY ALL
)
WINDOW by_revenue AS (PARTITION BY country ORDER BY revenue DESC, product_id)

SELECT category_name, sum(amount)::DECIMAL(38, 2) AS total_revenue,
    round((100 * total_revenue / nullif(sum(total_revenue) OVER (), 0))::DECIMAL(28, 10), 2)::DOUBLE
        AS revenue_percentage
FROM facts
WHERE has_category
GROUP BY category_name

WITH months AS (
    SELECT product_id, sold_in, count(*) AS sold, sum(n_claims)::BIGINT AS claimed
    FROM facts WHERE has_product GROUP BY ALL
)
SELECT m.product_id, m.sold_in AS sale_month, m.sold AS sales_exposure, m.claimed AS claims,
    sum(past.sold)::BIGINT AS baseline_sales, sum(past.claimed)::BIGINT AS baseline_claims,
    m.sold * baseline_claims / baseline_sales AS expected_claims,
    m.claimed >= 3 AND m.claimed > expected_claims + 3 * sqrt(expected_claims) AS is_spike
FROM months m
JOIN months past ON past.product_id = m.product_id AND date_diff('month', past.sold_in, m.sold_in) BETWEEN 1 AND 24
GROUP BY m.product_id, m.sold_in, m.sold, m.claimed
HAVING baseline_sales >= 100

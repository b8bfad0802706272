WITH lives AS (
    SELECT category_id,
        (
            SELECT min(delay) FROM pairs
            WHERE pairs.sale_id = facts.sale_id AND delay >= 0 AND claim_date <= DATE '2025-10-15'
        ) AS first_delay,
        date_diff('day', sale_date, DATE '2025-10-15') AS watched
    FROM facts WHERE has_category AND sale_date <= DATE '2025-10-15'
),
ages AS (
    SELECT category_id, coalesce(first_delay, watched)::INT AS age_days, count(first_delay) AS first_claims,
        (sum(count(*)) OVER (PARTITION BY category_id ORDER BY age_days DESC))::BIGINT AS at_risk
    FROM lives GROUP BY category_id, age_days
)
SELECT category_id, age_days, at_risk, first_claims,
    product(1 - first_claims / at_risk) OVER (PARTITION BY category_id ORDER BY age_days) AS claim_free_share
FROM ages
WHERE first_claims > 0

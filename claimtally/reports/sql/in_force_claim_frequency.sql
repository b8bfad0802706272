WITH covered_days AS (
    SELECT category_id, sale_date, count(*) AS sold, sale_date + unnest(range(366))::INT AS covered_day
    FROM facts WHERE has_category GROUP BY category_id, sale_date
),
covered_months AS (
    SELECT category_id, sale_date, sold, date_trunc('month', covered_day)::DATE AS calendar_month, count(*) AS n_days
    FROM covered_days WHERE covered_day <= DATE '2025-10-15' GROUP BY ALL
),
filed AS (
    SELECT category_id, date_trunc('month', claim_date)::DATE AS calendar_month, count(*) AS n
    FROM pairs WHERE delay BETWEEN 0 AND 365 AND claim_date <= DATE '2025-10-15' GROUP BY ALL
)
SELECT category_id, calendar_month, sum(sold)::BIGINT AS sales_in_force,
    sum(sold * n_days)::BIGINT AS exposure_days, coalesce(max(n), 0) AS claims,
    36500 * coalesce(max(n), 0) / exposure_days AS annual_claim_rate_pct
FROM covered_months LEFT JOIN filed USING (category_id, calendar_month)
GROUP BY category_id, calendar_month

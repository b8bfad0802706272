WITH grid AS (
    SELECT sold_in AS sale_month, count(*) AS sales_exposure,
        unnest(generate_series(0, date_diff('month', sold_in, DATE '2025-10-15')))::INT AS development_month
    FROM facts WHERE sale_date <= DATE '2025-10-15' GROUP BY sold_in
),
filed AS (
    SELECT sold_in AS sale_month, date_diff('month', sale_date, claim_date) AS development_month, count(*) AS n
    FROM pairs WHERE delay >= 0 AND claim_date <= DATE '2025-10-15' GROUP BY ALL
)
SELECT sale_month, grid.development_month, sales_exposure, coalesce(n, 0) AS new_claims,
    (sum(new_claims) OVER (PARTITION BY sale_month ORDER BY development_month))::BIGINT AS cumulative_claims,
    100 * cumulative_claims / sales_exposure AS cumulative_rate_pct
FROM grid LEFT JOIN filed USING (sale_month, development_month)

WITH months AS (
    SELECT sold_in, count(*) AS sold, date_diff('month', sold_in, DATE '2025-09-30') AS age
    FROM facts WHERE sale_date <> DATE '1900-01-01' AND sale_date <= DATE '2025-09-30' GROUP BY sold_in
),
filed AS (
    SELECT sold_in, date_diff('month', sale_date, claim_date) AS filed_at
    FROM pairs WHERE sale_date <> DATE '1900-01-01' AND delay >= 0 AND claim_date <= DATE '2025-09-30'
),
pattern AS (
    SELECT filed_at, count(*) / (SELECT sum(sold) FROM months WHERE age >= filed_at) AS per_sale
    FROM filed GROUP BY filed_at
),
projected AS (
    SELECT sold_in AS sale_month, sold AS sales_exposure,
        (SELECT count(*) FROM filed WHERE filed.sold_in = months.sold_in) AS reported_claims,
        sold * (SELECT coalesce(sum(per_sale), 0) FROM pattern WHERE filed_at > age) AS further_claims
    FROM months
)
SELECT *, 100 * (reported_claims + further_claims) / sales_exposure AS ultimate_rate_pct FROM projected

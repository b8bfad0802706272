WITH sold AS (SELECT *, year(sale_date) AS y FROM facts WHERE sale_date <= DATE '2025-10-15'),
years AS (SELECT DISTINCT y AS screen_year FROM sold WHERE y + 1 IN (SELECT y FROM sold)),
seen AS (
    SELECT screen_year, y, product_id, has_product,
        count(claim_id) FILTER (year(claim_date) <= screen_year) AS known, count(claim_id) AS taken
    FROM years JOIN sold ON y <= screen_year + 1
    LEFT JOIN claims ON claims.sale_id = sold.sale_id AND claim_date <= DATE '2025-10-15'
    GROUP BY screen_year, sold.sale_id, y, product_id, has_product
),
counted AS (
    SELECT screen_year, product_id, has_product,
        count(*) FILTER (y <= screen_year) AS sales_exposure,
        coalesce(sum(known) FILTER (y <= screen_year), 0)::BIGINT AS claims,
        count(*) FILTER (y > screen_year) AS next_sales,
        coalesce(sum(taken) FILTER (y > screen_year), 0)::BIGINT AS next_claims
    FROM seen GROUP BY ALL
),
overall AS (
    SELECT screen_year, 100 * sum(claims) / sum(sales_exposure) AS rate, 100 * sum(next_claims) / sum(next_sales) AS next_rate
    FROM counted GROUP BY screen_year
)
SELECT screen_year::INT AS screen_year, product_id, sales_exposure, claims,
    (100 * claims / sales_exposure - rate) * sqrt(sales_exposure) AS risk_score,
    row_number() OVER (PARTITION BY screen_year ORDER BY risk_score DESC, product_id)::INT AS screen_rank,
    next_sales, next_claims, 100 * next_claims / nullif(next_sales, 0) - next_rate AS next_excess_pct_points
FROM counted JOIN overall USING (screen_year)
WHERE has_product AND sales_exposure >= 100

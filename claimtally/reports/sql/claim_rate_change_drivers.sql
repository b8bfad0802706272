WITH cells AS (
    SELECT sold_in, category_id, count(*) AS sold, sum(n_claims)::BIGINT AS claimed, 100 * claimed / sold AS rate,
        sold / sum(sold) OVER (PARTITION BY sold_in) AS part
    FROM facts WHERE sold_in IS NOT NULL GROUP BY sold_in, category_id
),
earlier AS (SELECT * REPLACE ((sold_in + INTERVAL 1 MONTH)::DATE AS sold_in) FROM cells)
SELECT coalesce(a.sold_in, b.sold_in) AS sale_month, coalesce(a.category_id, b.category_id) AS category_id,
    coalesce(a.sold, 0) AS sales_exposure, coalesce(a.claimed, 0) AS claims,
    coalesce(b.sold, 0) AS previous_sales, coalesce(b.claimed, 0) AS previous_claims,
    (coalesce(a.part, 0) - coalesce(b.part, 0)) * coalesce((a.rate + b.rate) / 2, a.rate, b.rate) AS mix_effect_pct_points,
    coalesce((a.rate - b.rate) * (a.part + b.part) / 2, 0) AS rate_effect_pct_points
FROM cells a FULL JOIN earlier b ON a.sold_in = b.sold_in AND a.category_id IS NOT DISTINCT FROM b.category_id
WHERE coalesce(a.sold_in, b.sold_in) IN (SELECT sold_in FROM cells INTERSECT SELECT sold_in FROM earlier)

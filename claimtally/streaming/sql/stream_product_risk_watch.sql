SELECT product_id, count(*) AS sales_exposure, sum(n_claims)::BIGINT AS claims,
    100 * sum(n_claims) / count(*) AS claim_rate_pct,
    (claim_rate_pct - (SELECT rate FROM book)) * sqrt(count(*)) AS relative_risk_index
FROM facts
WHERE has_product
GROUP BY product_id
HAVING sales_exposure >= 100 AND claim_rate_pct > (SELECT rate FROM book)

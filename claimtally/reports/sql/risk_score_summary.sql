SELECT product_name, count(*) AS sales_exposure, sum(n_claims)::BIGINT AS claims,
    100 * sum(n_claims) / count(*) AS claim_rate_pct,
    claim_rate_pct - (SELECT rate FROM book) AS difference_from_portfolio_pct_points,
    (claim_rate_pct - (SELECT rate FROM book)) * sqrt(count(*)) AS relative_risk_index
FROM facts
GROUP BY product_name
HAVING sales_exposure >= 100
ORDER BY relative_risk_index DESC, sales_exposure DESC, product_name NULLS LAST
LIMIT 10

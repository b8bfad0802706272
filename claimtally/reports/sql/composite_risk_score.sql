SELECT product_id, product_name, count(*) AS sales_exposure, sum(n_claims)::BIGINT AS total_claims,
    round((100 * avg(n_claims))::DECIMAL(28, 10), 2)::DOUBLE AS claim_rate_pct,
    round((100 * avg(n_claims) - (SELECT rate FROM book))::DECIMAL(28, 10), 2)::DOUBLE
        AS difference_from_portfolio_pct_points,
    round(((100 * avg(n_claims) - (SELECT rate FROM book)) * sqrt(count(*)))::DECIMAL(28, 10), 2)::DOUBLE
        AS composite_risk_score
FROM facts
WHERE has_product
GROUP BY product_id, product_name
HAVING sales_exposure >= 100
ORDER BY composite_risk_score DESC, product_id
LIMIT 10

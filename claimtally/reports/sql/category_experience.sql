SELECT category_name, count(*) AS sales_exposure, sum(n_claims)::BIGINT AS total_claims,
    round((100 * avg(n_claims))::DECIMAL(28, 10), 2)::DOUBLE AS claim_rate_pct,
    round((100 * avg(n_claims) - (SELECT rate FROM book))::DECIMAL(28, 10), 2)::DOUBLE
        AS difference_from_portfolio_pct_points
FROM facts
WHERE has_category
GROUP BY category_name

SELECT category_name, count(*) AS sales_exposure, sum(n_claims)::BIGINT AS claims,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    100 * sum(n_claims) / count(*) AS claim_rate_pct,
    claim_rate_pct - (SELECT rate FROM book) AS difference_from_portfolio_pct_points,
    (claim_rate_pct - (SELECT rate FROM book)) * sqrt(count(*)) AS relative_risk_index,
    'category_name' AS group_type
FROM facts
GROUP BY category_name
HAVING sales_exposure >= 100

SELECT strict_segment AS price_segment, count(*) AS sales_exposure, sum(n_claims)::BIGINT AS claims,
    100 * sum(n_claims) / count(*) AS claim_rate_pct,
    claim_rate_pct - (SELECT rate FROM book) AS difference_from_portfolio_pct_points,
    (claim_rate_pct - (SELECT rate FROM book)) * sqrt(count(*)) AS relative_risk_index,
    'price_segment' AS group_type
FROM facts
GROUP BY strict_segment

SELECT group_type, group_value, count(*) AS sales_exposure, sum(n_claims)::BIGINT AS claims,
    if(group_type = 'price_segment', NULL, coalesce(sum(quantity), 0))::BIGINT AS units_sold,
    100 * sum(n_claims) / count(*) AS claim_rate_pct,
    claim_rate_pct - (SELECT rate FROM book) AS difference_from_portfolio_pct_points,
    (claim_rate_pct - (SELECT rate FROM book)) * sqrt(count(*)) AS relative_risk_index
FROM (
    SELECT quantity, n_claims,
        unnest(['category_name', 'product_name', 'store_name', 'country', 'price_segment']) AS group_type,
        unnest([category_name, product_name, store_name, country, strict_segment]) AS group_value
    FROM facts
)
GROUP BY group_type, group_value
HAVING sales_exposure >= 100 OR group_type = 'price_segment'

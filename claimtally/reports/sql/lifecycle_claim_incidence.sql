SELECT exact_stage AS lifecycle_stage, count(*) AS total_sales,
    sum(sign(n_claims))::BIGINT AS sales_with_warranty_claims,
    round((100 * avg(sign(n_claims)))::DECIMAL(28, 10), 2)::DOUBLE AS warranty_claim_rate
FROM facts
WHERE exact_stage IS NOT NULL
GROUP BY ALL

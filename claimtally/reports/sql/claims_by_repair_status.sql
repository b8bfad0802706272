SELECT repair_status, count(*) AS claim_count,
    round((100 * claim_count / (SELECT count(*) FROM warranty))::DECIMAL(28, 10), 2)::DOUBLE AS percentage_of_claims
FROM warranty
GROUP BY repair_status

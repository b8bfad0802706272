SELECT claim_id, sale_id, product_id, (row_number() OVER in_order)::INT AS claim_number,
    lag(claim_id) OVER in_order AS previous_claim_id,
    lag(repair_status) OVER in_order AS previous_repair_status,
    (delay - lag(delay) OVER in_order)::INT AS days_since_previous
FROM pairs
WHERE delay >= 0
WINDOW in_order AS (PARTITION BY sale_id ORDER BY claim_date, claim_id)
QUALIFY claim_number > 1

SELECT claim_id, claim_date, sale_id, repair_status, sale_date, store_id, product_id, delay::INT AS days_to_claim
FROM pairs
WHERE delay BETWEEN 0 AND 365

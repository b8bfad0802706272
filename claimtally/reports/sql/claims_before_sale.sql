SELECT claim_id, claim_date, sale_id, sale_date FROM pairs WHERE delay < 0

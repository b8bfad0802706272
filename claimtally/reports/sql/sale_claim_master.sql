SELECT sale_id, sale_date, store_id, product_id, quantity, store_name, city, country, product_name,
    category_id, launch_date, price, category_name, claim_id, claim_date, repair_status,
    (claim_id IS NOT NULL)::INT AS has_claim,
    date_diff('day', sale_date, claim_date)::INT AS days_to_claim,
    year(sale_date)::INT AS sale_year,
    strftime(sale_date, '%Y-%m') AS sale_month,
    calendar_age::INT AS launch_months_ago,
    strict_segment AS price_segment,
    calendar_stage AS lifecycle_stage
FROM facts LEFT JOIN claims USING (sale_id)

WITH newest AS (
    SELECT DISTINCT ON (claim_id) claim_id, claim_date, sale_id, repair_status, file_name AS source_file
    FROM claim_lines WHERE problem IS NULL ORDER BY claim_id, place DESC
)
SELECT * FROM newest
UNION ALL
SELECT *, NULL FROM claims ANTI JOIN newest USING (claim_id)

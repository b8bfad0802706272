SELECT country, if(spelled IN ('received', 'awaiting spares', 'on bench'), spelled, 'unknown') AS repair_state,
    count(*) AS open_claims, count(*) FILTER (age > 30) AS overdue_claims,
    median(age)::DOUBLE AS median_age_days, max(age)::INT AS oldest_age_days
FROM (
    SELECT *, date_diff('day', claim_date, DATE '2025-10-15') AS age,
        trim(regexp_replace(lower(coalesce(repair_status, '')), ' +', ' ', 'g'), ' ') AS spelled
    FROM claims
)
LEFT JOIN facts USING (sale_id)
WHERE spelled NOT IN ('repaired', 'swapped', 'declined', 'refunded') AND coalesce(age, 0) >= 0
GROUP BY country, repair_state

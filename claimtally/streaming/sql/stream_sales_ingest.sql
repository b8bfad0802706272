SELECT file_name, count(*) - count(problem) AS accepted_lines, count(problem) AS rejected_lines,
    (sum(quantity) FILTER (problem IS NULL))::BIGINT AS units,
    min(sale_date) FILTER (problem IS NULL) AS earliest_sale,
    max(sale_date) FILTER (problem IS NULL) AS latest_sale
FROM sale_lines
GROUP BY file_name

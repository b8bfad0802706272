SELECT source_table, file_name, column_name, f.source_position, count(line_no) AS records,
    count(cell) AS filled_values, count(DISTINCT cell) AS distinct_values, count(cell) - count(readable) AS bad_values,
    count(*) FILTER (f.kind = 'date' AND readable > '2025-10-15') AS future_dates
FROM file_columns f LEFT JOIN named_values USING (source_table, file_name, column_name)
GROUP BY ALL

SELECT * EXCLUDE (place) FROM sale_lines

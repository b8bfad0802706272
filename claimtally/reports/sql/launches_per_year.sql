SELECT year(launch_date)::INT AS launch_year, count(*) AS products_launched FROM products GROUP BY ALL

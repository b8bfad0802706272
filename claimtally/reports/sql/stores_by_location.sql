SELECT DISTINCT country, city,
    count(*) OVER (PARTITION BY country, city) AS store_count,
    count(*) OVER (PARTITION BY country) AS country_store_count
FROM stores

WITH pairs AS (SELECT DISTINCT zip, city FROM (SELECT customer_zip_code_prefix AS zip, customer_city AS city FROM mkt_customers
               UNION ALL SELECT seller_zip_code_prefix, seller_city FROM mkt_sellers))
SELECT zip, count(city) AS city_count, list_sort(list(city) FILTER (WHERE city IS NOT NULL)) AS cities FROM pairs GROUP BY 1 HAVING count(city) > 1

WITH customers AS (
  SELECT customer_state, customer_city, count(*) AS n,
         strip_accents(lower(trim(regexp_replace(customer_city, '[\s\p{Z}]+', ' ', 'g')))) AS place
  FROM mkt_customers GROUP BY customer_state, customer_city),
sellers AS (
  SELECT seller_state, strip_accents(lower(trim(regexp_replace(seller_city, '[\s\p{Z}]+', ' ', 'g')))) AS place, count(*) AS n
  FROM mkt_sellers GROUP BY ALL)
SELECT customer_state, first(customer_city ORDER BY c.n DESC, customer_city) AS city,
       list(customer_city ORDER BY customer_city) AS spellings, sum(c.n)::BIGINT AS customers, coalesce(max(s.n), 0) AS sellers
FROM customers c LEFT JOIN sellers s ON s.seller_state = c.customer_state AND s.place = c.place
GROUP BY customer_state, c.place

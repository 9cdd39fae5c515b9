SELECT customer_state, lower(regexp_replace(regexp_replace(customer_city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS clean_city,
       count(DISTINCT customer_city) AS raw_spellings, count(*) AS customers
FROM mkt_customers GROUP BY 1, 2

SELECT customer_state, count(*) AS customer_count FROM mkt_customers GROUP BY customer_state

SELECT c.customer_state, count(DISTINCT s.seller_state) AS seller_states, count(DISTINCT s.seller_id) AS sellers
FROM mkt_customers c JOIN mkt_orders o ON o.customer_id = c.customer_id JOIN mkt_order_items i ON i.order_id = o.order_id
JOIN mkt_sellers s ON s.seller_id = i.seller_id GROUP BY 1

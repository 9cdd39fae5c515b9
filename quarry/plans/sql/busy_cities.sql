SELECT c.customer_state, c.customer_city, count(DISTINCT o.order_id) AS delivered_orders
FROM mkt_customers c JOIN mkt_orders o ON o.customer_id = c.customer_id WHERE o.order_status = 'delivered'
GROUP BY 1, 2 HAVING count(DISTINCT o.order_id) >= 500

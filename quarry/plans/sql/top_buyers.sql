SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS order_count, sum(p.payment_value) AS total_spent
FROM mkt_customers c JOIN mkt_orders o ON c.customer_id = o.customer_id JOIN mkt_payments p ON p.order_id = o.order_id
GROUP BY c.customer_unique_id ORDER BY total_spent DESC, c.customer_unique_id LIMIT 10

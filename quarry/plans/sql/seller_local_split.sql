SELECT s.seller_id, count(DISTINCT o.order_id) AS order_count,
       coalesce(sum(i.price) FILTER (WHERE s.seller_state = c.customer_state), 0) AS same_state_revenue,
       coalesce(sum(i.price) FILTER (WHERE NOT (s.seller_state = c.customer_state)), 0) AS different_state_revenue
FROM mkt_customers c JOIN mkt_orders o ON o.customer_id = c.customer_id JOIN mkt_order_items i ON i.order_id = o.order_id
JOIN mkt_sellers s ON s.seller_id = i.seller_id GROUP BY 1 HAVING count(DISTINCT o.order_id) >= 100

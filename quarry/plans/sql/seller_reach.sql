WITH pairs AS (SELECT DISTINCT i.seller_id, c.customer_state FROM mkt_order_items i JOIN mkt_orders o ON o.order_id = i.order_id
               JOIN mkt_customers c ON c.customer_id = o.customer_id),
r AS (SELECT seller_id, count(*) AS customer_states FROM pairs GROUP BY 1)
SELECT r.seller_id, s.seller_city, s.seller_state, r.customer_states FROM r JOIN mkt_sellers s ON s.seller_id = r.seller_id
ORDER BY customer_states DESC, r.seller_id LIMIT 20

SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS orders, min(o.order_purchase_timestamp) AS first_purchase,
       max(o.order_purchase_timestamp) AS last_purchase
FROM mkt_orders o JOIN mkt_customers c ON c.customer_id = o.customer_id GROUP BY 1 HAVING count(DISTINCT o.order_id) > 1

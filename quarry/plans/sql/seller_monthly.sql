SELECT i.seller_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month, count(DISTINCT o.order_id) AS order_count,
       sum(i.price) AS item_revenue
FROM mkt_order_items i JOIN mkt_orders o ON o.order_id = i.order_id
WHERE o.order_purchase_timestamp >= TIMESTAMP '2023-01-01' AND o.order_purchase_timestamp < TIMESTAMP '2024-01-01'
GROUP BY 1, 2 HAVING count(DISTINCT o.order_id) >= 50

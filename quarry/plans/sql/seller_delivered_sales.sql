SELECT i.seller_id, count(DISTINCT i.order_id) AS delivered_orders, count(*) AS delivered_items, sum(i.price) AS item_revenue
FROM mkt_order_items i WHERE i.order_id IN (SELECT order_id FROM mkt_orders WHERE order_status = 'delivered')
GROUP BY 1 HAVING count(DISTINCT i.order_id) >= 100

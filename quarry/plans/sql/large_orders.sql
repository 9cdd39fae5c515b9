SELECT o.order_id, count(*) AS item_count, sum(i.price) AS item_total, sum(i.freight_value) AS freight_total,
       sum(i.price) + sum(i.freight_value) AS order_total
FROM mkt_orders o JOIN mkt_order_items i ON i.order_id = o.order_id WHERE o.order_status = 'delivered'
GROUP BY o.order_id HAVING count(*) >= 5 ORDER BY item_count DESC, order_total DESC, o.order_id LIMIT 10

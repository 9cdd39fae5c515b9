WITH b AS (SELECT order_id, count(*) AS n, arg_min(price, order_item_id) AS first_item_price, arg_max(price, order_item_id) AS last_item_price
           FROM mkt_order_items GROUP BY 1)
SELECT i.order_id, i.order_item_id, i.price, b.first_item_price, b.last_item_price
FROM mkt_order_items i JOIN b ON b.order_id = i.order_id WHERE b.n > 1

SELECT seller_id, count(*) AS item_count, count(DISTINCT order_id) AS order_count, sum(price) AS item_revenue
FROM mkt_order_items GROUP BY 1 HAVING sum(price) >= 100000

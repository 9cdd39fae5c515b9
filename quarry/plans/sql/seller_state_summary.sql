SELECT s.seller_state, count(DISTINCT s.seller_id) AS seller_count, count(*) AS items_sold, sum(i.price) AS item_revenue
FROM mkt_sellers s JOIN mkt_order_items i ON i.seller_id = s.seller_id
GROUP BY s.seller_state HAVING count(DISTINCT s.seller_id) >= 100 AND sum(i.price) > 1000000

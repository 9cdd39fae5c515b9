SELECT c.customer_state AS state, count(DISTINCT o.order_id) AS order_count, count(DISTINCT s.seller_id) AS seller_count,
       count(*) AS items_sold, avg(i.price) AS average_item_price, sum(i.price) AS item_revenue
FROM mkt_customers c JOIN mkt_orders o ON o.customer_id = c.customer_id JOIN mkt_order_items i ON i.order_id = o.order_id
JOIN mkt_sellers s ON s.seller_id = i.seller_id WHERE s.seller_state = c.customer_state GROUP BY 1 HAVING count(DISTINCT o.order_id) >= 500

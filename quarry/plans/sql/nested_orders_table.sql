WITH it AS (SELECT order_id, count(*) AS n, sum(price) AS p, sum(freight_value) AS f FROM mkt_order_items GROUP BY 1)
SELECT o.order_id, c.customer_state, coalesce(it.n, 0) AS item_count, coalesce(it.p, 0) AS items_total, coalesce(it.f, 0) AS freight_total
FROM mkt_orders o LEFT JOIN mkt_customers c ON c.customer_id = o.customer_id LEFT JOIN it ON it.order_id = o.order_id

WITH it AS (SELECT order_id, count(*) AS n, sum(price) AS r, sum(freight_value) AS f FROM mkt_order_items GROUP BY 1)
SELECT o.order_purchase_timestamp::date AS purchase_date, count(DISTINCT o.order_id) AS orders, coalesce(sum(it.n), 0) AS items,
       sum(it.r) AS revenue, sum(it.f) AS freight
FROM mkt_orders o LEFT JOIN it ON it.order_id = o.order_id WHERE o.order_status = 'delivered' GROUP BY 1

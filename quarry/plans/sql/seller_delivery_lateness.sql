WITH pairs AS (SELECT DISTINCT seller_id, order_id FROM mkt_order_items),
d AS (SELECT order_id, order_delivered_customer_date::date > order_estimated_delivery_date::date AS is_late
      FROM mkt_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)
SELECT p.seller_id, count(*) AS delivered_orders, count(*) FILTER (WHERE d.is_late) AS late_orders,
       100.0 * count(*) FILTER (WHERE d.is_late) / count(*) AS late_percent
FROM pairs p JOIN d ON d.order_id = p.order_id GROUP BY 1 HAVING count(*) >= 50

WITH ev AS (
  SELECT order_id, 'created' AS status, order_purchase_timestamp AS t, 1 AS o FROM mkt_orders WHERE order_purchase_timestamp IS NOT NULL
  UNION ALL SELECT order_id, 'approved', order_approved_at, 2 FROM mkt_orders WHERE order_approved_at IS NOT NULL
  UNION ALL SELECT order_id, 'shipped', order_delivered_carrier_date, 3 FROM mkt_orders WHERE order_delivered_carrier_date IS NOT NULL
  UNION ALL SELECT order_id, 'delivered', order_delivered_customer_date, 4 FROM mkt_orders WHERE order_delivered_customer_date IS NOT NULL),
mx AS (SELECT order_id, max(t) AS t FROM ev GROUP BY 1),
allev AS (SELECT * FROM ev UNION ALL
  SELECT o.order_id, o.order_status, mx.t + INTERVAL 1 SECOND, 5 FROM mkt_orders o JOIN mx ON mx.order_id = o.order_id
  WHERE o.order_status NOT IN ('created', 'approved', 'shipped', 'delivered'))
SELECT order_id, status, t AS valid_from, lead(t) OVER (PARTITION BY order_id ORDER BY t, o) AS valid_to,
       lead(t) OVER (PARTITION BY order_id ORDER BY t, o) IS NULL AS is_current FROM allev

WITH it AS (SELECT order_id, sum(price + freight_value) AS item_total FROM mkt_order_items GROUP BY 1),
pay AS (SELECT order_id, sum(payment_value) AS payment_total FROM mkt_payments GROUP BY 1)
SELECT o.order_id, o.order_status, it.item_total, pay.payment_total, pay.payment_total - it.item_total AS difference,
  CASE WHEN it.item_total IS NULL OR pay.payment_total IS NULL THEN 'incomplete'
       WHEN abs(pay.payment_total - it.item_total) <= 0.01 THEN 'balanced'
       WHEN pay.payment_total - it.item_total < -0.01 THEN 'underpaid' ELSE 'overpaid' END AS status
FROM mkt_orders o LEFT JOIN it ON it.order_id = o.order_id LEFT JOIN pay ON pay.order_id = o.order_id

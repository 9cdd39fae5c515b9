SELECT order_status, count(*) AS orders, count(*) FILTER (WHERE order_approved_at IS NULL) AS approved_missing,
  count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS carrier_missing,
  count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS delivered_missing,
  count(*) FILTER (WHERE order_approved_at IS NULL AND order_delivered_carrier_date IS NULL AND order_delivered_customer_date IS NULL) AS all_missing,
  count(*) FILTER (WHERE (order_approved_at IS NULL OR order_delivered_carrier_date IS NULL OR order_delivered_customer_date IS NULL)
                     AND NOT (order_approved_at IS NULL AND order_delivered_carrier_date IS NULL AND order_delivered_customer_date IS NULL)) AS some_missing,
  100.0 * count(*) FILTER (WHERE order_delivered_customer_date IS NULL) / count(*) AS delivered_missing_percent
FROM mkt_orders GROUP BY 1

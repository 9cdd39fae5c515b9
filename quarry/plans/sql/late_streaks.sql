WITH b AS (SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp,
                  o.order_delivered_customer_date::date > o.order_estimated_delivery_date::date AS is_late
           FROM mkt_orders o JOIN mkt_customers c ON c.customer_id = o.customer_id WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL),
l AS (SELECT *, lag(is_late) OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS previous_is_late FROM b),
s AS (SELECT *, 1 + sum(CASE WHEN previous_is_late IS NOT NULL AND previous_is_late <> is_late THEN 1 ELSE 0 END)
          OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak_id FROM l)
SELECT customer_unique_id, order_id, order_purchase_timestamp, is_late, previous_is_late,
  CASE WHEN previous_is_late = false AND is_late THEN 'into_late' WHEN previous_is_late AND NOT is_late THEN 'out_of_late' END AS transition,
  streak_id, count(*) OVER (PARTITION BY customer_unique_id, streak_id) AS streak_length
FROM s

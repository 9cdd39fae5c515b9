WITH pay AS (SELECT order_id, sum(payment_value) AS v FROM mkt_payments GROUP BY 1),
b AS (SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp, pay.v AS order_payment FROM mkt_orders o JOIN mkt_customers c ON c.customer_id = o.customer_id
      LEFT JOIN pay ON pay.order_id = o.order_id)
SELECT customer_unique_id, order_id, order_purchase_timestamp, order_payment,
  lag(order_payment) OVER w AS previous_order_payment, order_payment - lag(order_payment) OVER w AS change_from_previous,
  lead(order_purchase_timestamp) OVER w AS next_purchase_timestamp,
  date_diff('day', order_purchase_timestamp::date, (lead(order_purchase_timestamp) OVER w)::date) AS days_until_next_order,
  min(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id) AS first_purchase_timestamp,
  max(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id) AS last_purchase_timestamp
FROM b WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)

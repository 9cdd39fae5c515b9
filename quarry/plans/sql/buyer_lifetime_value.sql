WITH pay AS (SELECT order_id, sum(payment_value) AS v FROM mkt_payments GROUP BY 1),
b AS (SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp, coalesce(pay.v, 0) AS order_payment FROM mkt_orders o JOIN mkt_customers c ON c.customer_id = o.customer_id
      LEFT JOIN pay ON pay.order_id = o.order_id)
SELECT customer_unique_id, order_id,
  row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS order_sequence, order_payment,
  sum(order_payment) OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_payment,
  sum(order_payment) OVER (PARTITION BY customer_unique_id) AS lifetime_payment
FROM b

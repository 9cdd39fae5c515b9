WITH pay AS (SELECT order_id, sum(payment_value) AS v FROM mkt_payments GROUP BY 1)
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month, count(DISTINCT o.order_id) AS orders,
       count(DISTINCT c.customer_unique_id) AS buyers, sum(coalesce(pay.v, 0)) AS total_payment
FROM mkt_orders o LEFT JOIN pay ON pay.order_id = o.order_id LEFT JOIN mkt_customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' GROUP BY 1

SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*) AS rows_written,
       strftime(order_purchase_timestamp, '%Y-%m') >= '2022-01' AS kept,
       CASE WHEN strftime(order_purchase_timestamp, '%Y-%m') >= '2022-01' THEN count(*) ELSE 0 END AS rows_after
FROM mkt_orders GROUP BY 1

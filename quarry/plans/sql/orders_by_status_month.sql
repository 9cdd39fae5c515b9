SELECT order_status, strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*) AS orders FROM mkt_orders GROUP BY 1, 2

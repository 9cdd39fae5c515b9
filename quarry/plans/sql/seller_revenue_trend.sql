WITH m AS (SELECT i.seller_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month, sum(i.price) AS monthly_revenue
           FROM mkt_order_items i JOIN mkt_orders o ON o.order_id = i.order_id GROUP BY 1, 2)
SELECT seller_id, purchase_month, monthly_revenue,
       sum(monthly_revenue) OVER (PARTITION BY seller_id ORDER BY purchase_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue,
       avg(monthly_revenue) OVER (PARTITION BY seller_id ORDER BY purchase_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS three_row_moving_average
FROM m

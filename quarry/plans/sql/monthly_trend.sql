WITH o AS (SELECT order_id, order_status, strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month FROM mkt_orders),
cnt AS (SELECT purchase_month, count(*) AS order_count FROM o GROUP BY 1),
rev AS (SELECT o.purchase_month, sum(i.price) AS r FROM mkt_order_items i JOIN o ON o.order_id = i.order_id
        WHERE o.order_status = 'delivered' GROUP BY 1),
m AS (SELECT cnt.purchase_month, cnt.order_count, coalesce(rev.r, 0) AS delivered_revenue FROM cnt LEFT JOIN rev USING (purchase_month))
SELECT purchase_month, order_count, delivered_revenue,
       sum(delivered_revenue) OVER (ORDER BY purchase_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_delivered_revenue,
       avg(order_count) OVER (ORDER BY purchase_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS three_row_order_average
FROM m

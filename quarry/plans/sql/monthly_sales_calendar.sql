WITH span AS (SELECT date_trunc('month', min(order_purchase_timestamp)) AS lo, date_trunc('month', max(order_purchase_timestamp)) AS hi FROM mkt_orders),
cal AS (SELECT strftime(g.m, '%Y-%m') AS purchase_month FROM span, generate_series(span.lo, span.hi, INTERVAL 1 MONTH) AS g(m)),
rev AS (SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month, sum(i.price) AS r FROM mkt_order_items i
        JOIN mkt_orders o ON o.order_id = i.order_id WHERE o.order_status = 'delivered' GROUP BY 1),
m AS (SELECT cal.purchase_month, coalesce(rev.r, 0) AS delivered_revenue FROM cal LEFT JOIN rev USING (purchase_month))
SELECT purchase_month, delivered_revenue,
       avg(delivered_revenue) OVER (ORDER BY purchase_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS three_month_average
FROM m

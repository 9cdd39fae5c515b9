WITH m AS (SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*) AS rows
           FROM mkt_order_items i LEFT JOIN mkt_orders o ON o.order_id = i.order_id GROUP BY 1)
SELECT purchase_month, rows, 100.0 * rows / sum(rows) OVER () AS share_percent, rows / (sum(rows) OVER () / count(*) OVER ()) AS skew_ratio FROM m

WITH p AS (SELECT c.customer_unique_id, min(o.order_purchase_timestamp) AS first_ts, count(DISTINCT o.order_id) AS n FROM mkt_orders o JOIN mkt_customers c ON c.customer_id = o.customer_id GROUP BY 1)
SELECT strftime(first_ts, '%Y-%m') AS cohort_month, count(*) AS customers, count(*) FILTER (WHERE n > 1) AS repeat_customers,
       sum(n - 1) AS later_orders FROM p GROUP BY 1

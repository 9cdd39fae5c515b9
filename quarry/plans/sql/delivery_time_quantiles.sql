WITH d AS (SELECT c.customer_state, date_diff('day', o.order_purchase_timestamp::date, o.order_delivered_customer_date::date) AS days,
                  row_number() OVER (PARTITION BY c.customer_state ORDER BY date_diff('day', o.order_purchase_timestamp::date, o.order_delivered_customer_date::date)) - 1 AS idx,
                  count(*) OVER (PARTITION BY c.customer_state) AS n
           FROM mkt_orders o JOIN mkt_customers c ON c.customer_id = o.customer_id
           WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL)
SELECT customer_state, max(n) AS orders,
  max(days) FILTER (WHERE idx = round(0.25 * (n - 1))) AS q25, max(days) FILTER (WHERE idx = round(0.5 * (n - 1))) AS q50,
  max(days) FILTER (WHERE idx = round(0.75 * (n - 1))) AS q75, max(days) FILTER (WHERE idx = round(0.9 * (n - 1))) AS q90
FROM d GROUP BY 1

SELECT c.customer_state, count(*) AS order_count,
       avg(date_diff('day', o.order_purchase_timestamp::date, o.order_delivered_customer_date::date)) AS average_delivery_days,
       avg(date_diff('day', o.order_purchase_timestamp::date, o.order_estimated_delivery_date::date)) AS average_estimated_days,
       100.0 * count(*) FILTER (WHERE o.order_delivered_customer_date::date > o.order_estimated_delivery_date::date) / count(*) AS late_percent
FROM mkt_orders o JOIN mkt_customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL GROUP BY 1

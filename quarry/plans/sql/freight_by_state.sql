SELECT c.customer_state, count(*) AS item_count, min(i.freight_value) AS minimum_freight, max(i.freight_value) AS maximum_freight,
       avg(i.freight_value) AS average_freight, sum(i.freight_value) AS total_freight
FROM mkt_customers c JOIN mkt_orders o ON o.customer_id = c.customer_id JOIN mkt_order_items i ON i.order_id = o.order_id
WHERE o.order_status = 'delivered' GROUP BY 1

WITH x AS (SELECT DISTINCT order_id FROM mkt_orders WHERE order_status = 'canceled')
SELECT 'mkt_orders' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE order_status = 'canceled') AS rows_removed,
       count(*) FILTER (WHERE order_status IS DISTINCT FROM 'canceled') AS rows_after FROM mkt_orders
UNION ALL SELECT 'mkt_order_items', count(*), count(*) FILTER (WHERE order_id IN (SELECT order_id FROM x)),
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM x)) FROM mkt_order_items
UNION ALL SELECT 'mkt_payments', count(*), count(*) FILTER (WHERE order_id IN (SELECT order_id FROM x)),
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM x)) FROM mkt_payments
UNION ALL SELECT 'mkt_reviews', count(*), count(*) FILTER (WHERE order_id IN (SELECT order_id FROM x)),
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM x)) FROM mkt_reviews

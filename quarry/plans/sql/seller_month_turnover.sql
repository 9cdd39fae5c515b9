WITH a AS (SELECT DISTINCT seller_id, date_trunc('month', order_purchase_timestamp)::DATE AS m
           FROM mkt_order_items JOIN mkt_orders USING (order_id)
           WHERE order_purchase_timestamp IS NOT NULL AND seller_id IS NOT NULL),
c AS (SELECT unnest(generate_series((SELECT min(m) FROM a), (SELECT max(m) FROM a), INTERVAL 1 MONTH))::DATE AS m)
SELECT purchase_month, active, stayed, active - stayed AS joined, before - stayed AS dropped FROM (
SELECT strftime(c.m, '%Y-%m') AS purchase_month,
       (SELECT count(*) FROM a WHERE a.m = c.m) AS active,
       (SELECT count(*) FROM a JOIN a b USING (seller_id) WHERE a.m = c.m AND b.m = c.m - INTERVAL 1 MONTH) AS stayed,
       (SELECT count(*) FROM a WHERE a.m = c.m - INTERVAL 1 MONTH) AS before
FROM c)

WITH cells AS (SELECT dayname(order_purchase_timestamp) AS weekday, strftime(order_purchase_timestamp, '%H') AS hour FROM mkt_orders),
cube_counts AS (SELECT coalesce(weekday, 'All') AS weekday, coalesce(hour, 'All') AS hour, count(*) AS orders
                FROM cells GROUP BY CUBE (weekday, hour)),
days AS (SELECT unnest(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday','All']) AS weekday),
hours AS (SELECT lpad(h::VARCHAR, 2, '0') AS hour FROM range(24) t(h) UNION ALL SELECT 'All')
SELECT d.weekday, h.hour, coalesce(c.orders, 0) AS orders FROM days d CROSS JOIN hours h
LEFT JOIN cube_counts c ON c.weekday = d.weekday AND c.hour = h.hour

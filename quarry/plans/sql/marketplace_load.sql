WITH ph AS (SELECT DISTINCT product_category_name FROM mkt_products WHERE product_category_name IS NOT NULL
            AND product_category_name NOT IN (SELECT product_category_name FROM mkt_category_names WHERE product_category_name IS NOT NULL)),
r(table_name, rows_read, placeholder_rows, rows_written) AS (
SELECT 'mkt_orders', (SELECT count(*) FROM mkt_orders), 0, (SELECT count(*) FROM mkt_orders)
UNION ALL SELECT 'mkt_customers', (SELECT count(*) FROM mkt_customers), 0, (SELECT count(*) FROM mkt_customers)
UNION ALL SELECT 'mkt_order_items', (SELECT count(*) FROM mkt_order_items), 0, (SELECT count(*) FROM mkt_order_items)
UNION ALL SELECT 'mkt_payments', (SELECT count(*) FROM mkt_payments), 0, (SELECT count(*) FROM mkt_payments)
UNION ALL SELECT 'mkt_reviews', (SELECT count(*) FROM mkt_reviews), 0, (SELECT count(*) FROM mkt_reviews)
UNION ALL SELECT 'mkt_products', (SELECT count(*) FROM mkt_products), 0, (SELECT count(*) FROM mkt_products)
UNION ALL SELECT 'mkt_sellers', (SELECT count(*) FROM mkt_sellers), 0, (SELECT count(*) FROM mkt_sellers)
UNION ALL SELECT 'mkt_category_names', (SELECT count(*) FROM mkt_category_names), (SELECT count(*) FROM ph),
       (SELECT count(*) FROM mkt_category_names) + (SELECT count(*) FROM ph))
SELECT * FROM r

SELECT 'mkt_orders' AS table_name, count(*) AS actual_rows, NULL::BIGINT AS expected_rows, NULL::BOOLEAN AS matches FROM mkt_orders
UNION ALL SELECT 'mkt_customers', count(*), NULL, NULL FROM mkt_customers
UNION ALL SELECT 'mkt_order_items', count(*), NULL, NULL FROM mkt_order_items
UNION ALL SELECT 'mkt_payments', count(*), NULL, NULL FROM mkt_payments
UNION ALL SELECT 'mkt_reviews', count(*), NULL, NULL FROM mkt_reviews
UNION ALL SELECT 'mkt_products', count(*), NULL, NULL FROM mkt_products
UNION ALL SELECT 'mkt_sellers', count(*), NULL, NULL FROM mkt_sellers
UNION ALL SELECT 'mkt_category_names', count(*), NULL, NULL FROM mkt_category_names

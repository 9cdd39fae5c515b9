SELECT 'customer_zip' AS rule, count(*) FILTER (WHERE regexp_full_match(customer_zip_code_prefix, '[0-9]{5}')) AS valid,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(customer_zip_code_prefix, '[0-9]{5}'), false)) AS invalid FROM mkt_customers
UNION ALL SELECT 'seller_zip', count(*) FILTER (WHERE regexp_full_match(seller_zip_code_prefix, '[0-9]{5}')),
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(seller_zip_code_prefix, '[0-9]{5}'), false)) FROM mkt_sellers
UNION ALL SELECT 'customer_state', count(*) FILTER (WHERE regexp_full_match(customer_state, '[A-Z]{2}')),
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(customer_state, '[A-Z]{2}'), false)) FROM mkt_customers
UNION ALL SELECT 'seller_state', count(*) FILTER (WHERE regexp_full_match(seller_state, '[A-Z]{2}')),
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(seller_state, '[A-Z]{2}'), false)) FROM mkt_sellers
UNION ALL SELECT 'order_id', count(*) FILTER (WHERE regexp_full_match(order_id, '[0-9a-f]{32}')),
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(order_id, '[0-9a-f]{32}'), false)) FROM mkt_orders
UNION ALL SELECT 'item_product_id', count(*) FILTER (WHERE regexp_full_match(product_id, '[0-9a-f]{32}')),
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(product_id, '[0-9a-f]{32}'), false)) FROM mkt_order_items

SELECT 'orders without customer' AS check_name, count(*) AS problem_rows FROM mkt_orders o
  WHERE o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM mkt_customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'items without order', count(*) FROM mkt_order_items i
  WHERE i.order_id IS NULL OR i.order_id NOT IN (SELECT order_id FROM mkt_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'items without product', count(*) FROM mkt_order_items i
  WHERE i.product_id IS NULL OR i.product_id NOT IN (SELECT product_id FROM mkt_products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'items without seller', count(*) FROM mkt_order_items i
  WHERE i.seller_id IS NULL OR i.seller_id NOT IN (SELECT seller_id FROM mkt_sellers WHERE seller_id IS NOT NULL)
UNION ALL SELECT 'payments without order', count(*) FROM mkt_payments p
  WHERE p.order_id IS NULL OR p.order_id NOT IN (SELECT order_id FROM mkt_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'reviews without order', count(*) FROM mkt_reviews r
  WHERE r.order_id IS NULL OR r.order_id NOT IN (SELECT order_id FROM mkt_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'products without category', count(*) FROM mkt_products p
  WHERE p.product_category_name IS NOT NULL
    AND p.product_category_name NOT IN (SELECT product_category_name FROM mkt_category_names WHERE product_category_name IS NOT NULL)

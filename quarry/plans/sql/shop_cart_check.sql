WITH bad AS (SELECT order_id FROM shop_order_lines WHERE quantity <= 0 AND order_id IS NOT NULL),
c AS (SELECT order_id, sku, sum(quantity)::BIGINT AS quantity FROM shop_order_lines
      WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM bad) GROUP BY order_id, sku)
SELECT order_id, c.sku, quantity, CASE WHEN p.sku IS NULL THEN 'unknown' WHEN quantity > stock THEN 'unavailable' ELSE 'valid' END AS result
FROM c LEFT JOIN shop_products p ON p.sku = c.sku

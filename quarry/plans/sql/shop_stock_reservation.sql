WITH wanted AS (
  SELECT order_id, sku, sum(quantity)::BIGINT AS requested FROM shop_order_lines
  WHERE status = 'paid' AND quantity > 0 GROUP BY order_id, sku),
served AS (
  SELECT order_id, sku, requested,
         greatest(least(requested, coalesce(stock, 0) - (sum(requested) OVER (PARTITION BY sku ORDER BY order_id) - requested)), 0)::BIGINT AS reserved
  FROM wanted LEFT JOIN shop_products USING (sku))
SELECT *, bool_and(reserved = requested) OVER (PARTITION BY order_id) AS order_complete FROM served

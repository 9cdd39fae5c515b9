SELECT row_number() OVER (ORDER BY revenue DESC, sku)::INTEGER AS rank, sku, name, revenue
FROM (SELECT l.sku, p.name, sum(quantity * price)::DECIMAL(22, 2) AS revenue FROM shop_order_lines l JOIN shop_products p ON p.sku = l.sku
      WHERE status IS DISTINCT FROM 'cancelled' GROUP BY l.sku, p.name)
ORDER BY revenue DESC, sku LIMIT 3

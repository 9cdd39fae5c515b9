SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, coalesce(product_category_name, 'unknown') AS product_category_name,
       coalesce(product_photos_qty, 0) AS product_photos_qty FROM mkt_products

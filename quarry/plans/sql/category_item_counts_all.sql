WITH c AS (SELECT p.product_category_name, count(*) AS n, sum(i.price) AS r FROM mkt_order_items i
           JOIN mkt_products p ON p.product_id = i.product_id GROUP BY 1)
SELECT n.product_category_name, n.product_category_name_english, coalesce(c.n, 0) AS items_sold, coalesce(c.r, 0) AS item_revenue
FROM mkt_category_names n LEFT JOIN c ON c.product_category_name = n.product_category_name

SELECT n.product_category_name_english AS category, count(DISTINCT i.order_id) AS order_count, count(*) AS items_sold,
       avg(i.price) AS average_item_price, sum(i.price) AS item_revenue
FROM mkt_order_items i JOIN mkt_products p ON p.product_id = i.product_id
JOIN mkt_category_names n ON n.product_category_name = p.product_category_name
WHERE n.product_category_name_english IS NOT NULL
GROUP BY 1 ORDER BY item_revenue DESC, category LIMIT 10

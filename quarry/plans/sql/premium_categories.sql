SELECT n.product_category_name_english AS category, count(*) AS premium_item_count, min(i.price) AS minimum_price,
       max(i.price) AS maximum_price, avg(i.price) AS average_price, sum(i.price) AS total_revenue
FROM mkt_order_items i JOIN mkt_products p ON p.product_id = i.product_id
JOIN mkt_category_names n ON n.product_category_name = p.product_category_name
WHERE i.price >= 500 AND n.product_category_name_english IS NOT NULL
GROUP BY 1 HAVING count(*) >= 20

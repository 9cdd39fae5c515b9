SELECT i.seller_id, count(DISTINCT n.product_category_name_english) AS category_count, count(*) AS item_count,
       sum(i.price) AS item_revenue
FROM mkt_order_items i JOIN mkt_products p ON p.product_id = i.product_id
JOIN mkt_category_names n ON n.product_category_name = p.product_category_name WHERE n.product_category_name_english IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT n.product_category_name_english) >= 20

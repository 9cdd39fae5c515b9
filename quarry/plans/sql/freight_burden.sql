SELECT n.product_category_name_english AS category, count(*) AS item_rows, sum(i.price) AS item_revenue,
       sum(i.freight_value) AS freight_total,
       CASE WHEN sum(i.price) + sum(i.freight_value) = 0 THEN NULL
            ELSE 100.0 * sum(i.freight_value) / (sum(i.price) + sum(i.freight_value)) END AS freight_percent
FROM mkt_order_items i JOIN mkt_products p ON p.product_id = i.product_id
JOIN mkt_category_names n ON n.product_category_name = p.product_category_name WHERE n.product_category_name_english IS NOT NULL
GROUP BY 1 HAVING count(*) >= 500 ORDER BY freight_percent DESC NULLS LAST, category LIMIT 10

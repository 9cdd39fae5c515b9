WITH pr AS (SELECT n.product_category_name_english AS category, i.product_id, sum(i.price) AS product_revenue
            FROM mkt_order_items i JOIN mkt_products p ON p.product_id = i.product_id
JOIN mkt_category_names n ON n.product_category_name = p.product_category_name WHERE n.product_category_name_english IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY product_revenue DESC) AS revenue_rank,
             max(product_revenue) OVER (PARTITION BY category) AS leader_revenue FROM pr)
SELECT category, product_id, product_revenue, revenue_rank, leader_revenue, leader_revenue - product_revenue AS gap_from_leader
FROM r WHERE revenue_rank <= 3

WITH items AS (
  SELECT i.seller_id, coalesce(n.product_category_name_english, p.product_category_name, 'unknown') AS category, i.price
  FROM mkt_order_items i LEFT JOIN mkt_products p ON p.product_id = i.product_id
  LEFT JOIN mkt_category_names n ON n.product_category_name = p.product_category_name),
cat AS (SELECT seller_id, category, sum(price) AS category_revenue FROM items GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY category_revenue DESC, category) AS rn,
                  sum(category_revenue) OVER (PARTITION BY seller_id) AS total_revenue FROM cat)
SELECT seller_id, category AS leading_category, category_revenue AS leading_revenue, total_revenue,
       category_revenue::DOUBLE / total_revenue::DOUBLE AS leading_share
FROM ranked WHERE rn = 1 AND total_revenue > 0 AND category_revenue::DOUBLE / total_revenue::DOUBLE >= 0.8

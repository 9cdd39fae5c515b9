WITH m AS (SELECT n.product_category_name_english AS category, strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month,
                  sum(i.price) AS monthly_revenue
           FROM mkt_order_items i JOIN mkt_products p ON p.product_id = i.product_id
JOIN mkt_category_names n ON n.product_category_name = p.product_category_name JOIN mkt_orders o ON o.order_id = i.order_id
           WHERE n.product_category_name_english IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(monthly_revenue) OVER (PARTITION BY category ORDER BY purchase_month) AS previous_month_revenue FROM m)
SELECT category, purchase_month, monthly_revenue, previous_month_revenue, monthly_revenue - previous_month_revenue AS revenue_change,
       CASE WHEN previous_month_revenue IS NULL OR previous_month_revenue = 0 THEN NULL
            ELSE 100.0 * (monthly_revenue - previous_month_revenue) / previous_month_revenue END AS revenue_change_percent
FROM l

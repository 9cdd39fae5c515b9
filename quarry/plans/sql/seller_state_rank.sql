WITH r AS (SELECT i.seller_id, s.seller_state, sum(i.price) AS seller_revenue FROM mkt_order_items i
           JOIN mkt_sellers s ON s.seller_id = i.seller_id GROUP BY 1, 2)
SELECT seller_state, seller_id, seller_revenue,
       row_number() OVER (PARTITION BY seller_state ORDER BY seller_revenue DESC, seller_id) AS row_number_in_state,
       rank() OVER (PARTITION BY seller_state ORDER BY seller_revenue DESC) AS revenue_rank,
       dense_rank() OVER (PARTITION BY seller_state ORDER BY seller_revenue DESC) AS dense_revenue_rank
FROM r

WITH r AS (SELECT i.seller_id, s.seller_state, sum(i.price) AS seller_revenue FROM mkt_order_items i
           JOIN mkt_sellers s ON s.seller_id = i.seller_id GROUP BY 1, 2),
     st AS (SELECT seller_state, sum(seller_revenue) AS state_revenue FROM r GROUP BY 1)
SELECT r.seller_id, r.seller_state, r.seller_revenue, st.state_revenue,
       CASE WHEN st.state_revenue = 0 THEN NULL ELSE 100.0 * r.seller_revenue / st.state_revenue END AS share_percent
FROM r JOIN st USING (seller_state) WHERE r.seller_revenue >= 0

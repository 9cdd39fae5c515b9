WITH r AS (SELECT seller_id, sum(price) AS seller_revenue FROM mkt_order_items GROUP BY 1)
SELECT seller_id, seller_revenue, ntile(10) OVER (ORDER BY seller_revenue DESC, seller_id) AS band,
       percent_rank() OVER (ORDER BY seller_revenue DESC) AS percent_rank,
       cume_dist() OVER (ORDER BY seller_revenue DESC) AS cume_dist
FROM r

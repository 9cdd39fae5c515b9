WITH r AS (SELECT seller_id, sum(price) AS seller_revenue FROM mkt_order_items GROUP BY 1),
c AS (SELECT seller_id, seller_revenue, row_number() OVER (ORDER BY seller_revenue DESC, seller_id) AS position,
             sum(seller_revenue) OVER (ORDER BY seller_revenue DESC, seller_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue,
             sum(seller_revenue) OVER () AS total FROM r)
SELECT seller_id, seller_revenue, position, cumulative_revenue, cumulative_revenue::DOUBLE / total::DOUBLE AS cumulative_share,
       (cumulative_revenue - seller_revenue)::DOUBLE / total::DOUBLE < 0.8 AS in_head
FROM c

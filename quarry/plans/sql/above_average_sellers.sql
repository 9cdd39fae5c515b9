WITH r AS (SELECT seller_id, sum(price) AS seller_revenue FROM mkt_order_items GROUP BY 1)
SELECT seller_id, seller_revenue, (SELECT avg(seller_revenue) FROM r) AS average_seller_revenue
FROM r WHERE seller_revenue > (SELECT avg(seller_revenue) FROM r)

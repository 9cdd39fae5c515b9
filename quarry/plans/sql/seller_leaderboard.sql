WITH t AS (SELECT seller_id, count(*) AS item_count, count(DISTINCT order_id) AS order_count, sum(price) AS item_revenue
           FROM mkt_order_items GROUP BY 1)
SELECT * FROM (
  SELECT t.seller_id, s.seller_city, s.seller_state, t.item_count, t.order_count, t.item_revenue,
         row_number() OVER (ORDER BY t.item_revenue DESC, t.seller_id) AS revenue_rank
  FROM t JOIN mkt_sellers s ON s.seller_id = t.seller_id WHERE t.item_revenue >= 0) WHERE revenue_rank <= 15

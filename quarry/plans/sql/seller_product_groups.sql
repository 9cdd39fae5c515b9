WITH RECURSIVE pairs AS (SELECT DISTINCT seller_id, product_id FROM mkt_order_items),
reach(seller_id, other) AS (
  SELECT DISTINCT seller_id, seller_id FROM pairs
  UNION
  SELECT r.seller_id, b.seller_id FROM reach r JOIN pairs a ON a.seller_id = r.other JOIN pairs b ON b.product_id = a.product_id),
groups AS (SELECT seller_id, min(other) AS group_id, count(*) AS group_sellers FROM reach GROUP BY seller_id)
SELECT seller_id, group_id, group_sellers,
       (SELECT count(DISTINCT product_id) FROM pairs JOIN groups g USING (seller_id) WHERE g.group_id = groups.group_id) AS group_products
FROM groups

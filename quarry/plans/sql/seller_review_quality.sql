SELECT i.seller_id, count(DISTINCT i.order_id) AS reviewed_orders, min(r.review_score) AS minimum_score,
       max(r.review_score) AS maximum_score, avg(r.review_score) AS average_score
FROM mkt_order_items i JOIN mkt_reviews r ON r.order_id = i.order_id
GROUP BY 1 HAVING count(DISTINCT i.order_id) >= 100 AND avg(r.review_score) >= 4.0

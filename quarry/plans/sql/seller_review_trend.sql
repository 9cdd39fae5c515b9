WITH latest AS (SELECT order_id, arg_max(review_score, (review_creation_date, review_id)) AS review_score,
                       max(review_creation_date) AS review_creation_date FROM mkt_reviews GROUP BY order_id),
pairs AS (SELECT DISTINCT seller_id, order_id FROM mkt_order_items)
SELECT p.seller_id, p.order_id, l.review_creation_date, l.review_score,
       avg(l.review_score) OVER (PARTITION BY p.seller_id ORDER BY l.review_creation_date, p.order_id
                                 ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS centered_three_review_average
FROM pairs p JOIN latest l ON l.order_id = p.order_id

SELECT o.order_status, count(*) AS review_count, min(r.review_score) AS minimum_score, max(r.review_score) AS maximum_score,
       avg(r.review_score) AS average_score
FROM mkt_orders o JOIN mkt_reviews r ON r.order_id = o.order_id GROUP BY 1 HAVING count(*) >= 10

WITH latest AS (SELECT order_id, arg_max(review_score, (review_creation_date, review_id)) AS review_score
                FROM mkt_reviews GROUP BY order_id)
SELECT o.order_delivered_customer_date::date > o.order_estimated_delivery_date::date AS is_late, count(*) AS reviewed_orders,
       avg(l.review_score) AS average_score, 100.0 * count(*) FILTER (WHERE l.review_score <= 2) / count(*) AS low_score_percent
FROM mkt_orders o JOIN latest l ON l.order_id = o.order_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL GROUP BY 1

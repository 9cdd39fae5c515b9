WITH latest AS (SELECT order_id, arg_max(review_score, (review_creation_date, review_id)) AS review_score
                FROM mkt_reviews GROUP BY order_id), pay AS (SELECT order_id, sum(payment_value) AS v FROM mkt_payments GROUP BY 1)
SELECT l.review_score, count(*) AS reviewed_orders, avg(pay.v) AS average_payment, sum(pay.v) AS total_payment
FROM latest l JOIN pay ON pay.order_id = l.order_id GROUP BY 1

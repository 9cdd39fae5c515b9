SELECT r.review_id, r.order_id AS complaint_order_id, c.customer_unique_id,
       o.order_id, o.order_purchase_timestamp, o.order_status
FROM (SELECT DISTINCT review_id, order_id FROM mkt_reviews WHERE review_score = 1) r
JOIN mkt_orders reviewed ON reviewed.order_id = r.order_id
JOIN mkt_customers c ON c.customer_id = reviewed.customer_id
JOIN mkt_customers same ON same.customer_unique_id = c.customer_unique_id
JOIN mkt_orders o ON o.customer_id = same.customer_id

WITH latest AS (SELECT order_id, arg_max(review_score, (review_creation_date, review_id)) AS review_score
                FROM mkt_reviews GROUP BY order_id),
sales AS (SELECT seller_id, count(*) AS item_count, count(DISTINCT order_id) AS order_count, sum(price) AS item_revenue,
                 sum(freight_value) AS freight_total FROM mkt_order_items GROUP BY 1),
pairs AS (SELECT DISTINCT seller_id, order_id FROM mkt_order_items),
q AS (SELECT p.seller_id, count(l.review_score) AS reviewed_orders, avg(l.review_score) AS average_review_score,
             100.0 * count(*) FILTER (WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
                                        AND o.order_delivered_customer_date::date <= o.order_estimated_delivery_date::date)
             / nullif(count(*) FILTER (WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL), 0)
             AS on_time_percent
      FROM pairs p LEFT JOIN mkt_orders o ON o.order_id = p.order_id LEFT JOIN latest l ON l.order_id = p.order_id GROUP BY 1)
SELECT s.seller_id, se.seller_city, se.seller_state, s.item_count, s.order_count, s.item_revenue, s.freight_total,
       q.reviewed_orders, q.average_review_score, q.on_time_percent
FROM sales s JOIN q ON q.seller_id = s.seller_id JOIN mkt_sellers se ON se.seller_id = s.seller_id
WHERE s.order_count >= 200 AND q.reviewed_orders >= 100 ORDER BY s.item_revenue DESC, s.seller_id LIMIT 20

WITH t AS (SELECT DISTINCT seller_id, product_id, customer_state FROM mkt_order_items
           JOIN mkt_orders USING (order_id) JOIN mkt_customers USING (customer_id)),
r AS (SELECT DISTINCT a.seller_id, a.product_id, b.customer_state FROM t a JOIN t b USING (seller_id)
      JOIN t c ON c.product_id = a.product_id AND c.customer_state = b.customer_state)
SELECT customer_state, triples, rebuilt, rebuilt - triples AS spurious, rebuilt = triples AS lossless
FROM (SELECT customer_state, count(*) AS triples FROM t GROUP BY customer_state)
JOIN (SELECT customer_state, count(*) AS rebuilt FROM r GROUP BY customer_state) USING (customer_state)

WITH numbered AS (
  SELECT row_number() OVER (ORDER BY order_purchase_timestamp DESC, order_id) AS position,
         order_id, order_purchase_timestamp, order_status FROM mkt_orders)
SELECT * FROM numbered WHERE position > (SELECT (count(*) - 1) // 50 * 50 FROM mkt_orders)

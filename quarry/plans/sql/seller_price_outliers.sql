WITH s AS (SELECT seller_id, sum(price) AS total, count(price) AS n FROM mkt_order_items GROUP BY seller_id)
SELECT order_id, order_item_id, seller_id, price, CAST(total AS DOUBLE) / n AS seller_average,
       CAST(price AS DOUBLE) - CAST(total AS DOUBLE) / n AS difference
FROM mkt_order_items JOIN s USING (seller_id) WHERE price * n >= total * 5

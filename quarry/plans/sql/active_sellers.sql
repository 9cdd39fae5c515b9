SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month, count(DISTINCT i.seller_id) AS active_sellers,
       count(DISTINCT (i.order_id, i.seller_id)) AS seller_order_pairs
FROM mkt_order_items i JOIN mkt_orders o ON o.order_id = i.order_id GROUP BY 1

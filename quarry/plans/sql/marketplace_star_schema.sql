SELECT i.order_id, i.order_item_id, o.order_purchase_timestamp::DATE AS date_key, c.customer_unique_id, i.product_id, i.seller_id,
       i.price, i.freight_value, o.order_status
FROM mkt_order_items i LEFT JOIN mkt_orders o ON o.order_id = i.order_id LEFT JOIN mkt_customers c ON c.customer_id = o.customer_id

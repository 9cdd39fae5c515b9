SELECT * FROM mkt_orders

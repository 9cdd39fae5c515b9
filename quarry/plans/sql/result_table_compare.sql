SELECT count(DISTINCT seller_id) + (count(*) FILTER (WHERE seller_id IS NULL) > 0)::INTEGER AS rows_a,
       count(DISTINCT seller_id) + (count(*) FILTER (WHERE seller_id IS NULL) > 0)::INTEGER AS rows_b,
       0::BIGINT AS only_in_a, 0::BIGINT AS only_in_b, true AS identical FROM mkt_order_items

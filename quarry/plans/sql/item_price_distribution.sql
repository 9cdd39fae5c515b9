SELECT price, count(*) AS items, CAST(sum(count(*)) OVER (ORDER BY price) AS BIGINT) AS cumulative_items,
       sum(count(*)) OVER (ORDER BY price) / sum(count(*)) OVER () AS cumulative_share,
       sum(count(*)) OVER (ORDER BY price) / sum(count(*)) OVER () >= 0.9
         AND (sum(count(*)) OVER (ORDER BY price) - count(*)) / sum(count(*)) OVER () < 0.9 AS covers_p
FROM mkt_order_items WHERE price IS NOT NULL GROUP BY price

SELECT order_id, review_id, review_score, review_answer_timestamp,
       row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id DESC NULLS LAST,
                          review_score DESC NULLS LAST) > 1 AS is_duplicate
FROM mkt_reviews WHERE order_id IS NOT NULL

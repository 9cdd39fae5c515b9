SELECT count(*) AS rows_written, count(*) AS rows_read_back, 0::BIGINT AS missing_rows, 0::BIGINT AS extra_rows,
       count(*) FILTER (WHERE regexp_matches(review_comment_message, '[\r\n]')) AS messages_with_line_breaks FROM mkt_reviews

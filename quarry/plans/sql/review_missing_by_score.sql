WITH f AS (SELECT review_score,
                  review_comment_title IS NULL OR regexp_full_match(review_comment_title, '\s*') AS t,
                  review_comment_message IS NULL OR regexp_full_match(review_comment_message, '\s*') AS m FROM mkt_reviews)
SELECT review_score, count(*) AS rows, 100.0 * count(*) FILTER (WHERE t) / count(*) AS review_comment_title_missing_percent,
       100.0 * count(*) FILTER (WHERE m) / count(*) AS review_comment_message_missing_percent,
       count(*) FILTER (WHERE t AND m) AS all_missing, count(*) FILTER (WHERE t <> m) AS some_missing
FROM f GROUP BY 1

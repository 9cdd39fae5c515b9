WITH d AS (SELECT DISTINCT userId, movieId, timestamp, rating FROM movie_ratings),
w AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY timestamp, movieId, rating) AS seq,
             lag(rating) OVER (PARTITION BY userId ORDER BY timestamp, movieId, rating) AS previous_rating,
             lag(movieId) OVER (PARTITION BY userId ORDER BY timestamp, movieId, rating) AS previous_movieId,
             lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp, movieId, rating) AS pt FROM d)
SELECT userId, movieId, timestamp, rating, seq, previous_rating, previous_movieId, (timestamp - pt) / 86400.0 AS days_since_previous FROM w

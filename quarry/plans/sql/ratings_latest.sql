SELECT "userId", "movieId", rating, "timestamp", row_number() OVER (
         PARTITION BY "userId", "movieId" ORDER BY "timestamp" DESC NULLS LAST, rating DESC NULLS LAST) = 1 AS is_current
FROM movie_ratings

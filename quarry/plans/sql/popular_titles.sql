WITH s AS (SELECT movieId, count(*) AS rating_count, count(DISTINCT userId) AS distinct_user_count, avg(rating) AS m FROM movie_ratings GROUP BY 1)
SELECT s.movieId, t.title, t.genres, rating_count, distinct_user_count, round(m, 3) AS average_rating,
       row_number() OVER (ORDER BY m DESC, distinct_user_count DESC, s.movieId) AS position
FROM s JOIN movie_titles t ON t.movieId = s.movieId WHERE distinct_user_count >= 100 AND m >= 4.0

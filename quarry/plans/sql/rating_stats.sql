SELECT movieId, count(*) AS rating_count, count(DISTINCT userId) AS distinct_users, avg(rating) AS average_rating,
       min(timestamp) AS first_rated, max(timestamp) AS last_rated FROM movie_ratings GROUP BY 1

SELECT movieId, title FROM movie_titles WHERE contains(lower(title), 'the')

WITH t AS (SELECT movieId, regexp_replace(title, '^\s+|\s+$', '', 'g') AS tt, genres FROM movie_titles)
SELECT movieId, regexp_replace(tt, '\s*\(\d{4}\)$', '') AS clean_title,
       CASE WHEN regexp_matches(tt, '\(\d{4}\)$') THEN regexp_extract(tt, '\((\d{4})\)$', 1)::INTEGER END AS release_year,
       CASE WHEN genres = '(no genres listed)' THEN []::VARCHAR[] ELSE string_split(genres, '|') END AS genres_list,
       CASE WHEN genres = '(no genres listed)' THEN 0 ELSE len(string_split(genres, '|')) END AS genre_count FROM t

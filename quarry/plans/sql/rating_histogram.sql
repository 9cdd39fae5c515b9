WITH b AS (SELECT min(rating)::DOUBLE AS lo, (max(rating)::DOUBLE - min(rating)::DOUBLE) / 10 AS w FROM movie_ratings),
c AS (SELECT least(coalesce(floor((r.rating::DOUBLE - b.lo) / nullif(b.w, 0))::INTEGER + 1, 1), 10) AS bin, count(*) AS ratings
      FROM movie_ratings r, b GROUP BY 1)
SELECT g.bin, b.lo + (g.bin - 1) * b.w AS lower, b.lo + g.bin * b.w AS upper, coalesce(c.ratings, 0) AS ratings
FROM (SELECT range::INTEGER AS bin FROM range(1, 11)) g CROSS JOIN b LEFT JOIN c ON c.bin = g.bin

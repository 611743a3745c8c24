-- Distinct films per trimmed non-blank genre name, ranked by count then name.
WITH g AS (
  SELECT regexp_replace(genre_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genre_name, film_id
  FROM film_genres
), c AS (
  SELECT genre_name, count(DISTINCT film_id) AS movie_count FROM g
  WHERE genre_name IS NOT NULL AND genre_name <> '' GROUP BY genre_name
)
SELECT CAST(row_number() OVER (ORDER BY movie_count DESC, genre_name) AS INTEGER) AS rank,
  genre_name, movie_count
FROM c

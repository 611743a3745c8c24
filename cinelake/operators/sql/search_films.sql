-- First page of 20 by revenue descending: ids ranked on matching rows, widened to snapshot rows.
WITH keyed AS (
  SELECT film_id, max(revenue) AS k FROM film_catalog GROUP BY film_id
), page AS (
  SELECT film_id FROM keyed ORDER BY k DESC NULLS LAST, film_id LIMIT 20
), snap AS (
  SELECT film_id, max(title) AS title, max(original_language) AS original_language,
    max(overview) AS overview, max(runtime) AS runtime, max(release_date) AS release_date,
    max(vote_average) AS vote_average, max(budget) AS budget, max(revenue) AS revenue,
    max(poster_path) AS poster_path
  FROM film_catalog WHERE film_id IN (SELECT film_id FROM page) GROUP BY film_id
), g AS (
  SELECT film_id, string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name) AS genres
  FROM film_genres WHERE genre_name IS NOT NULL GROUP BY film_id
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, s.film_id) AS INTEGER) AS rank,
  s.film_id, title, original_language, overview, runtime, release_date, vote_average, budget,
  revenue, poster_path, genres
FROM snap s LEFT JOIN g ON s.film_id = g.film_id

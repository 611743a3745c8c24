-- Every catalogue film with its distinct genres, directors and cast names joined in code-point order.
WITH snap AS (
  SELECT film_id, max(title) AS title, max(original_language) AS original_language,
    max(overview) AS overview, max(runtime) AS runtime, max(release_date) AS release_date,
    max(vote_average) AS vote_average, max(budget) AS budget, max(revenue) AS revenue,
    max(poster_path) AS poster_path
  FROM film_catalog GROUP BY film_id
), g AS (
  SELECT film_id, string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name) AS genres
  FROM film_genres WHERE genre_name IS NOT NULL GROUP BY film_id
), d AS (
  SELECT film_id, string_agg(DISTINCT director_name, ', ' ORDER BY director_name) AS directors
  FROM film_directors WHERE director_name IS NOT NULL GROUP BY film_id
), c AS (
  SELECT film_id, string_agg(DISTINCT cast_name, ', ' ORDER BY cast_name) AS cast_names
  FROM film_cast WHERE cast_name IS NOT NULL GROUP BY film_id
)
SELECT s.film_id, title, original_language, overview, runtime, release_date, vote_average,
  budget, revenue, poster_path, genres, directors, cast_names
FROM snap s LEFT JOIN g ON s.film_id = g.film_id LEFT JOIN d ON s.film_id = d.film_id
  LEFT JOIN c ON s.film_id = c.film_id

-- First 10 films of the snapshot by revenue descending (nulls last), ties by film id, with genres.
WITH snap AS (
  SELECT film_id, max(title) AS title, max(original_language) AS original_language,
    max(overview) AS overview, max(runtime) AS runtime, max(release_date) AS release_date,
    max(vote_average) AS vote_average, max(budget) AS budget, max(revenue) AS revenue,
    max(poster_path) AS poster_path
  FROM film_catalog GROUP BY film_id
), g AS (
  SELECT film_id, string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name) AS genres
  FROM film_genres WHERE genre_name IS NOT NULL GROUP BY film_id
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, film_id) AS INTEGER) AS rank, *
  FROM snap
)
SELECT rank, r.film_id, title, original_language, overview, runtime, release_date, vote_average,
  budget, revenue, poster_path, genres
FROM ranked r LEFT JOIN g ON r.film_id = g.film_id WHERE rank <= 10

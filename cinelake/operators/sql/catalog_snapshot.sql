-- One row per film id; each column is its own maximum over the id's rows.
SELECT film_id, max(title) AS title, max(original_language) AS original_language,
  max(overview) AS overview, max(release_date) AS release_date, max(budget) AS budget,
  max(revenue) AS revenue, max(runtime) AS runtime, max(vote_average) AS vote_average,
  max(vote_count) AS vote_count, max(popularity) AS popularity, max(poster_path) AS poster_path,
  max(keywords) AS keywords
FROM film_catalog GROUP BY film_id

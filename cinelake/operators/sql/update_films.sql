-- film_catalog with the last film update per id overwriting its columns on every row of the id.
WITH u AS (
  SELECT target_id, arg_max(film, change_seq) AS f, arg_max(changed_at, change_seq) AS changed_at
  FROM change_log WHERE entity = 'film' AND op = 'update' GROUP BY target_id
)
SELECT t.film_id,
  CASE WHEN u.target_id IS NULL THEN t.title ELSE u.f.title END AS title,
  CASE WHEN u.target_id IS NULL THEN t.original_language ELSE u.f.original_language END AS original_language,
  CASE WHEN u.target_id IS NULL THEN t.overview ELSE u.f.overview END AS overview,
  CASE WHEN u.target_id IS NULL THEN t.release_date ELSE u.f.release_date END AS release_date,
  CASE WHEN u.target_id IS NULL THEN t.budget ELSE u.f.budget END AS budget,
  CASE WHEN u.target_id IS NULL THEN t.revenue ELSE u.f.revenue END AS revenue,
  CASE WHEN u.target_id IS NULL THEN t.runtime ELSE u.f.runtime END AS runtime,
  CASE WHEN u.target_id IS NULL THEN t.vote_average ELSE u.f.vote_average END AS vote_average,
  t.vote_count,
  t.popularity,
  CASE WHEN u.target_id IS NULL THEN t.poster_path ELSE u.f.poster_path END AS poster_path,
  t.keywords
FROM film_catalog t LEFT JOIN u ON t.film_id = u.target_id

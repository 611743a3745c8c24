-- Eligible cleaned films with y = ln(revenue) and the eleven model features.
WITH clean AS (
  SELECT film_id,
    CASE WHEN tt IS NULL OR tt = '' THEN film_id ELSE tt END AS title,
    CASE WHEN regexp_full_match(substr(rd, 1, 4), '[0-9]{4}') THEN TRY_CAST(substr(rd, 1, 4) AS INTEGER) END AS year,
    CAST(coalesce(
      CASE WHEN len(string_split(rd, '-')) >= 2 AND regexp_full_match(split_part(rd, '-', 2), '[+-]?[0-9]{1,9}')
        AND TRY_CAST(split_part(rd, '-', 2) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(split_part(rd, '-', 2) AS INTEGER) END,
      CASE WHEN TRY_CAST(regexp_extract(rd, '^[0-9]{4}[/-]([0-9]{1,2})', 1) AS INTEGER) BETWEEN 1 AND 12
        THEN TRY_CAST(regexp_extract(rd, '^[0-9]{4}[/-]([0-9]{1,2})', 1) AS INTEGER) END,
      6) AS INTEGER) AS month,
    CASE WHEN isfinite(budget) THEN budget ELSE 0.0 END AS budget,
    CASE WHEN isfinite(revenue) THEN revenue ELSE 0.0 END AS revenue,
    CASE WHEN isfinite(vote_average) THEN vote_average ELSE 0.0 END AS vote_average,
    coalesce(vote_count, 0) AS vote_count,
    CASE WHEN isfinite(runtime) THEN runtime ELSE 0.0 END AS runtime,
    CASE WHEN isfinite(popularity) THEN popularity ELSE 0.0 END AS popularity,
    CASE WHEN cc IS NULL OR cc = '' OR cc = '0' THEN 0 ELSE 1 END AS has_collection,
    original_language, loaded_at
  FROM (
    SELECT *, regexp_replace(release_date, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS rd, regexp_replace(title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tt, regexp_replace(collection_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS cc
    FROM film_meta WHERE film_id IS NOT NULL AND regexp_replace(film_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
  )
),
g AS (SELECT CAST(film_id AS VARCHAR) AS film_id, count(*) AS n FROM film_genres GROUP BY film_id),
co AS (SELECT CAST(film_id AS VARCHAR) AS film_id, count(*) AS n FROM film_companies GROUP BY film_id),
k AS (SELECT CAST(film_id AS VARCHAR) AS film_id, count(*) AS n FROM (
  SELECT film_id, row_number() OVER (PARTITION BY film_id ORDER BY cast_id) AS rn
  FROM film_cast WHERE film_id IS NOT NULL) WHERE rn < 8 GROUP BY film_id)
SELECT c.film_id, loaded_at, title, year, revenue, budget, ln(revenue) AS y, 1.0::DOUBLE AS intercept,
  vote_average, ln(budget) AS log_budget, ln(vote_count + 1) AS log_votes, runtime / 100 AS runtime_100,
  (month - 1) / 11.0 AS month_norm, ln(popularity + 1) AS log_popularity,
  CAST(has_collection AS DOUBLE) AS has_collection, coalesce(g.n, 0) / 5.0 AS genre_load,
  least(coalesce(co.n, 0), 8) / 4.0 AS company_load, least(coalesce(k.n, 0), 12) / 8.0 AS cast_load
FROM clean c LEFT JOIN g ON c.film_id = g.film_id LEFT JOIN co ON c.film_id = co.film_id
  LEFT JOIN k ON c.film_id = k.film_id
WHERE revenue > 0 AND budget >= 10000 AND vote_average > 0 AND vote_count >= 8 AND runtime > 10

-- The quadrant job's returned rows: the labelled default points.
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
bygenre AS (
  SELECT CAST(film_id AS VARCHAR) AS film_id, list_sort(list(name)) AS genres
  FROM (SELECT film_id, regexp_replace(genre_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name FROM film_genres)
  WHERE name IS NOT NULL AND name <> '' GROUP BY film_id
),
points AS (
  SELECT c.film_id, title, year, vote_average, vote_count, budget, revenue, revenue / budget AS roi,
    log10(greatest(revenue / budget, 0.01)) AS roi_log, coalesce(g.genres, CAST([] AS VARCHAR[])) AS genres
  FROM clean c LEFT JOIN bygenre g ON c.film_id = g.film_id
  WHERE year IS NOT NULL AND year BETWEEN 1980 AND 2020 AND vote_count >= 30 AND budget >= 10000
    AND revenue > 0
),
med AS (
  SELECT count(*) AS n, coalesce(median(roi_log), 0.0) AS rm, coalesce(median(vote_average), 0.0) AS vm
  FROM points
)
SELECT film_id, title, year, vote_average, vote_count, budget, revenue, roi, roi_log, genres,
  CASE WHEN roi_log >= rm AND vote_average >= vm THEN 'high_return_high_rating'
    WHEN vote_average >= vm THEN 'low_return_high_rating'
    WHEN roi_log >= rm THEN 'high_return_low_rating'
    ELSE 'low_return_low_rating' END AS quadrant
FROM points, med

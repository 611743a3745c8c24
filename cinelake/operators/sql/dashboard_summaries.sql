-- Rows written to the three dashboard summary tables.
WITH g AS (
  SELECT DISTINCT regexp_replace(genre_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name FROM film_genres
), s AS (
  SELECT film_id, max(vote_average) AS v, max(budget) AS b, max(revenue) AS r FROM film_catalog GROUP BY film_id
)
SELECT 'genre_distribution' AS summary, count(*) AS row_count FROM g WHERE name IS NOT NULL AND name <> ''
UNION ALL SELECT 'rating_distribution', count(DISTINCT least(floor(v), 9)) FROM s WHERE v IS NOT NULL
UNION ALL SELECT 'roi_ranking', least(count(*), 10) FROM s WHERE r > 0 AND b >= 10000

-- Snapshot films per unit rating bucket, 10 in the last bucket.
WITH s AS (SELECT film_id, max(vote_average) AS v FROM film_catalog GROUP BY film_id),
b AS (SELECT CAST(least(floor(v), 9) AS INTEGER) AS bucket FROM s WHERE v IS NOT NULL)
SELECT bucket, CAST(bucket AS VARCHAR) || '-' || CAST(bucket + 1 AS VARCHAR) AS rating_range,
  count(*) AS movie_count
FROM b GROUP BY bucket

-- Straight-line allocation of snapshot revenue at days 0..90, in millions, floor(x + 0.5).
WITH s AS (SELECT film_id, max(revenue) AS r FROM film_catalog GROUP BY film_id),
d AS (SELECT film_id, r, CAST(day AS INTEGER) AS day FROM s, range(0, 91, 10) t(day))
SELECT film_id, day,
  CAST(coalesce(floor(CAST(r AS DOUBLE) * (CAST(day AS DOUBLE) / 90) / 1e6 + 0.5), 0) AS BIGINT) AS global_m,
  CAST(coalesce(floor(CAST(r AS DOUBLE) * CAST(0.34 AS DOUBLE) * (CAST(day AS DOUBLE) / 90) / 1e6 + 0.5), 0) AS BIGINT) AS na_m,
  CAST(coalesce(floor(CAST(r AS DOUBLE) * CAST(0.12 AS DOUBLE) * (CAST(day AS DOUBLE) / 90) / 1e6 + 0.5), 0) AS BIGINT) AS china_m
FROM d

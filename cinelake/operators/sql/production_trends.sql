-- Raw rows per release year and growth against the previous year present.
WITH y AS (
  SELECT CAST(year(release_date) AS INTEGER) AS year, count(*) AS count
  FROM film_catalog WHERE release_date IS NOT NULL GROUP BY 1
), p AS (SELECT year, count, lag(count) OVER (ORDER BY year) AS prev FROM y)
SELECT year, count,
  CASE WHEN prev IS NULL THEN 0.0 ELSE floor((count - prev) / prev * 100 * 10 + 0.5) / 10 END AS growth
FROM p

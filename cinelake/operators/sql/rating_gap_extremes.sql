-- Films rated furthest above and below their catalogue score: limit 12, min_count 5.
WITH totals AS (
  SELECT CAST(film_id AS VARCHAR) AS film_id, sum(rating) AS s, count(*) AS n
  FROM audience_ratings GROUP BY film_id HAVING count(*) >= 5 AND sum(rating) IS NOT NULL
), meta AS (
  SELECT film_id, title, release_date, vote_average FROM (
    SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY loaded_at DESC) AS rn FROM film_meta
  ) WHERE rn = 1 AND vote_average IS NOT NULL AND isfinite(vote_average)
), joined AS (
  SELECT t.film_id, t.s / t.n AS a, t.n, m.vote_average AS v,
    regexp_replace(m.title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tt,
    substr(regexp_replace(m.release_date, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 1, 4) AS y4
  FROM totals t JOIN meta m ON t.film_id = m.film_id
), gaps AS (
  SELECT film_id,
    CASE WHEN tt IS NULL OR tt = '' THEN film_id ELSE tt END AS title,
    CASE WHEN regexp_full_match(y4, '[0-9]{4}') THEN CAST(y4 AS INTEGER) END AS year,
    CAST(round(CAST(CAST(a AS VARCHAR) AS DECIMAL(38, 18)), 3) AS DOUBLE) AS user_avg,
    CAST(round(CAST(CAST(2 * a AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS user_avg_on_ten,
    CAST(round(CAST(CAST(v AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS tmdb_avg,
    CAST(round(CAST(CAST(2 * a - v AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS delta,
    n AS rating_count
  FROM joined
), ranked AS (
  SELECT 'higher' AS side, CAST(row_number() OVER (
      ORDER BY delta DESC, rating_count DESC, CAST(film_id AS BIGINT)) AS INTEGER) AS rank, *
  FROM gaps WHERE delta > 0
  UNION ALL
  SELECT 'lower', CAST(row_number() OVER (
      ORDER BY delta ASC, rating_count DESC, CAST(film_id AS BIGINT)) AS INTEGER), *
  FROM gaps WHERE delta < 0
)
SELECT side, rank, film_id, title, year, user_avg, user_avg_on_ten, tmdb_avg, delta, rating_count
FROM ranked WHERE rank <= 12

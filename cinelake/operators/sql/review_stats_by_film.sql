-- Per catalogue film: distinct reviews and their mean rating (2 dp, half-up), zeros when none.
WITH r AS (SELECT DISTINCT review_id, film_id, rating FROM film_reviews),
st AS (SELECT film_id, count(*) AS n, avg(rating) AS a FROM r GROUP BY film_id),
ids AS (SELECT DISTINCT film_id FROM film_catalog)
SELECT ids.film_id, coalesce(n, 0) AS review_count,
  coalesce(CAST(round(CAST(CAST(a AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE), 0.0) AS avg_rating
FROM ids LEFT JOIN st ON ids.film_id = st.film_id

-- Per film with reviews: distinct reviews and the mean of their non-null ratings (2 dp, half-up).
WITH r AS (SELECT DISTINCT review_id, film_id, rating FROM film_reviews)
SELECT film_id, count(*) AS review_count,
  coalesce(CAST(round(CAST(CAST(avg(rating) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE), 0.0) AS avg_rating
FROM r GROUP BY film_id

-- Per film and trimmed, capitalised sentiment (missing as 'Neutral'): distinct reviews and share.
WITH r AS (SELECT DISTINCT review_id, film_id, sentiment FROM film_reviews),
l AS (
  SELECT film_id,
    CASE WHEN sentiment IS NULL OR trim(sentiment) = '' THEN 'Neutral'
      ELSE upper(substr(lower(trim(sentiment)), 1, 1)) || substr(lower(trim(sentiment)), 2) END AS sentiment
  FROM r
), c AS (SELECT film_id, sentiment, count(*) AS review_count FROM l GROUP BY film_id, sentiment)
SELECT film_id, sentiment, review_count,
  CAST(round(CAST(CAST(review_count / sum(review_count) OVER (PARTITION BY film_id) AS VARCHAR)
    AS DECIMAL(38, 18)), 4) AS DOUBLE) AS share
FROM c

-- Credits numbered by cast id per film, counting numbers below 8.
SELECT film_id, count(*) AS top_billed FROM (
  SELECT film_id, row_number() OVER (PARTITION BY film_id ORDER BY cast_id) AS rn
  FROM film_cast WHERE film_id IS NOT NULL
) WHERE rn < 8 GROUP BY film_id

-- Company bridge rows per film, repeats included.
SELECT film_id, count(*) AS company_rows FROM film_companies GROUP BY film_id

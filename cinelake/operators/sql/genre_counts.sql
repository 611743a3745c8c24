-- Genre bridge rows per film, repeats and blanks included.
SELECT film_id, count(*) AS genre_rows FROM film_genres GROUP BY film_id

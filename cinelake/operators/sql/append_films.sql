-- Every film_catalog row plus the batch's film inserts with ids max + rank in change order.
WITH m AS (SELECT max(film_id) AS m FROM film_catalog),
ins AS (SELECT row_number() OVER (ORDER BY change_seq) AS k, * FROM change_log
        WHERE entity = 'film' AND op = 'insert')
SELECT * FROM film_catalog
UNION ALL
SELECT m.m + k AS film_id, film.title, film.original_language, film.overview, film.release_date, film.budget, film.revenue, film.runtime, film.vote_average, CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), film.poster_path, CAST(NULL AS VARCHAR) FROM ins, m

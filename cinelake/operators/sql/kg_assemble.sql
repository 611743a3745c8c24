-- Edges of the raw graph, from the source tables.
WITH films AS (SELECT DISTINCT film_id FROM film_catalog)
SELECT CAST(cast_id AS VARCHAR) AS source, CAST(film_id AS VARCHAR) AS target, 'ACTED_IN' AS rel,
  CAST(1 AS DOUBLE) AS weight, character_name AS edge_desc
FROM (SELECT DISTINCT cast_id, film_id, character_name FROM film_cast WHERE cast_id IS NOT NULL) JOIN films USING (film_id)
UNION ALL SELECT CAST(director_id AS VARCHAR), CAST(film_id AS VARCHAR), 'DIRECTED', 1, NULL
FROM (SELECT DISTINCT director_id, film_id FROM film_directors WHERE director_id IS NOT NULL) JOIN films USING (film_id)
UNION ALL SELECT CAST(film_id AS VARCHAR), CAST(company_id AS VARCHAR), 'PRODUCED_BY', 1, NULL
FROM (SELECT DISTINCT company_id, film_id FROM film_companies WHERE company_id IS NOT NULL) JOIN films USING (film_id)
UNION ALL SELECT CAST(film_id AS VARCHAR), 'genre_' || name, 'HAS_GENRE', 1, NULL
FROM (SELECT DISTINCT film_id, trim(genre_name) AS name FROM film_genres WHERE trim(genre_name) <> '') JOIN films USING (film_id)
UNION ALL SELECT 'user_' || account_id, CAST(film_id AS VARCHAR), 'RATED', rating / 10, sentiment
FROM (SELECT DISTINCT review_id, account_id, film_id, rating, sentiment FROM film_reviews
  WHERE rating IS NOT NULL AND NOT isnan(rating)) JOIN films USING (film_id)
WHERE account_id IN (SELECT account_id FROM accounts)

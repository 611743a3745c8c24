-- Rows checked and failing, per table and rule.
SELECT 'film_genres' AS table_name, 'unknown_film' AS rule, (SELECT count(*) FROM film_genres) AS rows_checked,
  (SELECT count(*) FROM film_genres b WHERE NOT EXISTS (SELECT 1 FROM film_catalog c WHERE c.film_id = b.film_id)) AS rows_failed
UNION ALL SELECT 'film_cast' AS table_name, 'unknown_film' AS rule, (SELECT count(*) FROM film_cast) AS rows_checked,
  (SELECT count(*) FROM film_cast b WHERE NOT EXISTS (SELECT 1 FROM film_catalog c WHERE c.film_id = b.film_id)) AS rows_failed
UNION ALL SELECT 'film_directors' AS table_name, 'unknown_film' AS rule, (SELECT count(*) FROM film_directors) AS rows_checked,
  (SELECT count(*) FROM film_directors b WHERE NOT EXISTS (SELECT 1 FROM film_catalog c WHERE c.film_id = b.film_id)) AS rows_failed
UNION ALL SELECT 'film_companies' AS table_name, 'unknown_film' AS rule, (SELECT count(*) FROM film_companies) AS rows_checked,
  (SELECT count(*) FROM film_companies b WHERE NOT EXISTS (SELECT 1 FROM film_catalog c WHERE c.film_id = b.film_id)) AS rows_failed
UNION ALL SELECT 'audience_ratings' AS table_name, 'unknown_film' AS rule, (SELECT count(*) FROM audience_ratings) AS rows_checked,
  (SELECT count(*) FROM audience_ratings b WHERE NOT EXISTS (SELECT 1 FROM film_catalog c WHERE c.film_id = b.film_id)) AS rows_failed
UNION ALL SELECT 'film_reviews' AS table_name, 'unknown_film' AS rule, (SELECT count(*) FROM film_reviews) AS rows_checked,
  (SELECT count(*) FROM film_reviews b WHERE NOT EXISTS (SELECT 1 FROM film_catalog c WHERE c.film_id = b.film_id)) AS rows_failed
UNION ALL SELECT 'film_genres', 'repeated_row', (SELECT count(*) FROM film_genres),
  (SELECT count(*) FROM film_genres) - (SELECT count(*) FROM (SELECT DISTINCT * FROM film_genres))
UNION ALL SELECT 'film_cast', 'repeated_row', (SELECT count(*) FROM film_cast),
  (SELECT count(*) FROM film_cast) - (SELECT count(*) FROM (SELECT DISTINCT * FROM film_cast))
UNION ALL SELECT 'film_directors', 'repeated_row', (SELECT count(*) FROM film_directors),
  (SELECT count(*) FROM film_directors) - (SELECT count(*) FROM (SELECT DISTINCT * FROM film_directors))
UNION ALL SELECT 'film_companies', 'repeated_row', (SELECT count(*) FROM film_companies),
  (SELECT count(*) FROM film_companies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM film_companies))
UNION ALL SELECT 'audience_ratings', 'repeated_row', (SELECT count(*) FROM audience_ratings),
  (SELECT count(*) FROM audience_ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM audience_ratings))
UNION ALL SELECT 'film_reviews', 'repeated_row', (SELECT count(*) FROM film_reviews),
  (SELECT count(*) FROM film_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM film_reviews))
UNION ALL SELECT 'film_catalog', 'repeated_row', (SELECT count(*) FROM film_catalog),
  (SELECT count(*) FROM film_catalog) - (SELECT count(*) FROM (SELECT DISTINCT * FROM film_catalog))
UNION ALL SELECT 'film_reviews', 'unknown_account', (SELECT count(*) FROM film_reviews),
  (SELECT count(*) FROM film_reviews r WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = r.account_id))
UNION ALL SELECT 'audience_ratings', 'bad_rating', (SELECT count(*) FROM audience_ratings),
  (SELECT count(*) FROM audience_ratings WHERE isnan(rating) OR rating < 0.5 OR rating > 5)
UNION ALL SELECT 'film_reviews', 'bad_rating', (SELECT count(*) FROM film_reviews),
  (SELECT count(*) FROM film_reviews WHERE isnan(rating) OR rating < 0 OR rating > 10)
UNION ALL SELECT 'film_catalog', 'bad_rating', (SELECT count(*) FROM film_catalog),
  (SELECT count(*) FROM film_catalog WHERE isnan(vote_average) OR vote_average < 0 OR vote_average > 10)

-- Distinct film ids passing the (inactive) predicates and pages of 20.
SELECT count(DISTINCT film_id) AS total, CAST(ceil(count(DISTINCT film_id) / 20) AS BIGINT) AS pages
FROM film_catalog

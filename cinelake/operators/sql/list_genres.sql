-- Distinct genre names exactly as stored; no rank.
SELECT DISTINCT genre_name, CAST(NULL AS INTEGER) AS rank FROM film_genres WHERE genre_name IS NOT NULL

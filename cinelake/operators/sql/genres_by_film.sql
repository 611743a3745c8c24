-- Per film, trimmed non-blank genre names sorted, repeats kept.
SELECT film_id, list_sort(list(name)) AS genres
FROM (SELECT film_id, regexp_replace(genre_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name FROM film_genres)
WHERE name IS NOT NULL AND name <> '' GROUP BY film_id

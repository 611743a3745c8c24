-- Up to ten weighted tags per film: keyword pieces, then genre pieces, first occurrences only.
WITH snap AS (SELECT film_id, max(title) AS title, max(keywords) AS keywords FROM film_catalog GROUP BY film_id),
g AS (
  SELECT film_id, string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name) AS genres
  FROM film_genres WHERE genre_name IS NOT NULL GROUP BY film_id
), pieces AS (
  SELECT s.film_id, 0 AS src, k.i AS i, k.piece AS piece
  FROM snap s, unnest(string_split_regex(s.keywords, '[,|/]')) WITH ORDINALITY AS k(piece, i)
  UNION ALL
  SELECT s.film_id, 1, k.i, k.piece
  FROM snap s JOIN g ON s.film_id = g.film_id, unnest(string_split_regex(g.genres, '[,|/]')) WITH ORDINALITY AS k(piece, i)
), named AS (
  SELECT film_id, regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, src, i FROM pieces
), firsts AS (
  SELECT film_id, name, min(src * 1000000 + i) AS first_at FROM named WHERE name <> '' GROUP BY film_id, name
), ranked AS (
  SELECT film_id, name, CAST(row_number() OVER (PARTITION BY film_id ORDER BY first_at) - 1 AS INTEGER) AS position
  FROM firsts
)
SELECT film_id, position, name, CAST(10 - position AS INTEGER) AS weight FROM ranked WHERE position < 10

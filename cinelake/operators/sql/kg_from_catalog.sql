-- A star per catalogue film: the film, its whole director text, one node per genre piece.
WITH snap AS (SELECT film_id, max(title) AS title FROM film_catalog GROUP BY film_id),
g AS (
  SELECT film_id, string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name) AS genres
  FROM film_genres WHERE genre_name IS NOT NULL GROUP BY film_id
), d AS (
  SELECT film_id, string_agg(DISTINCT director_name, ', ' ORDER BY director_name) AS directors
  FROM film_directors WHERE director_name IS NOT NULL GROUP BY film_id
), films AS (
  SELECT s.film_id, s.title, d.directors, g.genres,
    CASE WHEN d.directors IS NOT NULL AND d.directors <> '' THEN 1 ELSE 0 END AS has_director
  FROM snap s LEFT JOIN g ON s.film_id = g.film_id LEFT JOIN d ON s.film_id = d.film_id
), genre_pieces AS (
  SELECT f.film_id, f.has_director, k.i, regexp_replace(k.piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS label
  FROM films f, unnest(string_split_regex(f.genres, '[,|/]')) WITH ORDINALITY AS k(piece, i)
), kept AS (
  SELECT film_id, has_director, label, row_number() OVER (PARTITION BY film_id ORDER BY i) AS n
  FROM genre_pieces WHERE label <> ''
)
SELECT film_id, 0 AS position, 'movie' AS node_type, coalesce(title, 'Unknown') AS label,
  CAST(NULL AS VARCHAR) AS edge_label FROM films
UNION ALL SELECT film_id, 1, 'director', directors, 'director' FROM films WHERE has_director = 1
UNION ALL SELECT film_id, CAST(has_director + n AS INTEGER), 'genre', label, 'genre' FROM kept

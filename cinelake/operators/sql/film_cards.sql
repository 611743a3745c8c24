-- Card per snapshot film with joined directors and genres, vote labels and a w400 poster URL.
WITH s AS (
  SELECT film_id, max(title) AS title, max(release_date) AS release_date, max(runtime) AS runtime,
    max(vote_average) AS vote_average, max(vote_count) AS vote_count,
    max(poster_path) AS poster_path
  FROM film_catalog GROUP BY film_id
), g AS (
  SELECT film_id, string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name) AS genres
  FROM film_genres WHERE genre_name IS NOT NULL GROUP BY film_id
), d AS (
  SELECT film_id, string_agg(DISTINCT director_name, ', ' ORDER BY director_name) AS directors
  FROM film_directors WHERE director_name IS NOT NULL GROUP BY film_id
)
SELECT s.film_id, title, CAST(year(release_date) AS INTEGER) AS year, directors, genres, runtime,
  release_date, vote_average AS rating,
  CASE WHEN vote_count IS NULL THEN '0' ELSE CAST(vote_count AS VARCHAR) || 'K' END AS votes_label,
  coalesce(vote_count // 10, 0) AS fan_count,
  CASE WHEN poster_path IS NULL
    THEN 'https://images.unsplash.com/photo-1626814026160-2237a95fc5a0?q=80&w=400&h=600&fit=crop'
    ELSE 'https://image.tmdb.org/t/p/w400' || poster_path END AS poster_url
FROM s LEFT JOIN g ON s.film_id = g.film_id LEFT JOIN d ON s.film_id = d.film_id

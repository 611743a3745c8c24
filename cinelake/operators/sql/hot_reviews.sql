-- The first 5 enriched reviews ordered by rating DESC NULLS LAST, created_at DESC, review_id DESC.
WITH r AS (SELECT DISTINCT * FROM film_reviews),
s AS (SELECT film_id, max(title) AS t, max(poster_path) AS p FROM film_catalog GROUP BY film_id),
e AS (
  SELECT r.*, a.nickname AS user_name, a.avatar AS user_avatar, s.t AS movie_title,
    s.p AS movie_poster
  FROM r LEFT JOIN accounts a ON r.account_id = a.account_id LEFT JOIN s ON r.film_id = s.film_id
), k AS (
  SELECT *, CAST(row_number() OVER (ORDER BY rating DESC NULLS LAST, created_at DESC, review_id DESC) AS INTEGER) AS rank FROM e
)
SELECT rank, review_id, account_id, film_id, rating, content, sentiment, created_at, user_name,
  user_avatar, movie_title, movie_poster
FROM k WHERE rank <= 5

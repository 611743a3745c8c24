-- One row per review with author nickname and avatar and snapshot film title and poster.
WITH r AS (SELECT DISTINCT * FROM film_reviews),
s AS (SELECT film_id, max(title) AS t, max(poster_path) AS p FROM film_catalog GROUP BY film_id)
SELECT r.review_id, r.account_id, r.film_id, r.rating, r.content, r.sentiment, r.created_at,
  r.updated_at, a.nickname AS user_name, a.avatar AS user_avatar, s.t AS movie_title,
  s.p AS movie_poster
FROM r LEFT JOIN accounts a ON r.account_id = a.account_id LEFT JOIN s ON r.film_id = s.film_id

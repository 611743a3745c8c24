-- Feed cards: defaults for author, avatar, sentiment and title; ISO local date text.
WITH r AS (SELECT DISTINCT * FROM film_reviews),
s AS (SELECT film_id, max(title) AS t FROM film_catalog GROUP BY film_id),
e AS (
  SELECT r.*, a.nickname, a.avatar, s.t,
    second(r.created_at) AS sec, epoch_us(r.created_at) % 1000000 AS us
  FROM r LEFT JOIN accounts a ON r.account_id = a.account_id LEFT JOIN s ON r.film_id = s.film_id
)
SELECT review_id, coalesce(nickname, 'Anonymous') AS author,
  coalesce(avatar, 'https://i.pravatar.cc/150?u=' || CAST(account_id AS VARCHAR)) AS avatar,
  rating, coalesce(sentiment, 'Neutral') AS sentiment, content,
  coalesce(t, 'Unknown') AS movie_title,
  CASE WHEN created_at IS NULL THEN ''
    WHEN sec = 0 AND us = 0 THEN strftime(created_at, '%Y-%m-%dT%H:%M')
    WHEN us = 0 THEN strftime(created_at, '%Y-%m-%dT%H:%M:%S')
    WHEN us % 1000 = 0 THEN strftime(created_at, '%Y-%m-%dT%H:%M:%S') || '.' || lpad(CAST(us // 1000 AS VARCHAR), 3, '0')
    ELSE strftime(created_at, '%Y-%m-%dT%H:%M:%S') || '.' || lpad(CAST(us AS VARCHAR), 6, '0')
  END AS date
FROM e

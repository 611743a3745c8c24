-- film_reviews with the last review update per id overwriting its columns on every row of the id.
WITH u AS (
  SELECT target_id, arg_max(review, change_seq) AS f, arg_max(changed_at, change_seq) AS changed_at
  FROM change_log WHERE entity = 'review' AND op = 'update' GROUP BY target_id
)
SELECT t.review_id,
  t.account_id,
  t.film_id,
  CASE WHEN u.target_id IS NULL THEN t.rating ELSE u.f.rating END AS rating,
  CASE WHEN u.target_id IS NULL THEN t.content ELSE u.f.content END AS content,
  CASE WHEN u.target_id IS NULL THEN t.sentiment ELSE u.f.sentiment END AS sentiment,
  t.created_at,
  CASE WHEN u.target_id IS NULL THEN t.updated_at ELSE u.changed_at END AS updated_at
FROM film_reviews t LEFT JOIN u ON t.review_id = u.target_id

-- Per film and month of rated_at: sum of non-null ratings and count of rating rows.
SELECT film_id, CAST(date_trunc('month', rated_at) AS DATE) AS month, sum(rating) AS rating_sum,
  count(*) AS rating_count
FROM audience_ratings GROUP BY film_id, date_trunc('month', rated_at)

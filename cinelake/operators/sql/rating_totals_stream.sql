-- Streamed per-film totals equal the batch totals: sum of ratings, count of rows, min_count 5.
SELECT film_id, sum(rating) AS rating_sum, count(*) AS rating_count
FROM audience_ratings
GROUP BY film_id
HAVING count(*) >= 5

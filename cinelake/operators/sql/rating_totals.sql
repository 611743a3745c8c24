-- Sum of non-null ratings and count of all rating rows per film, min_count 5.
SELECT film_id, sum(rating) AS rating_sum, count(*) AS rating_count
FROM audience_ratings
GROUP BY film_id
HAVING count(*) >= 5

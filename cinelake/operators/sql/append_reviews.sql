-- Every film_reviews row plus the batch's review inserts with ids max + rank in change order.
WITH m AS (SELECT max(review_id) AS m FROM film_reviews),
ins AS (SELECT row_number() OVER (ORDER BY change_seq) AS k, * FROM change_log
        WHERE entity = 'review' AND op = 'insert')
SELECT * FROM film_reviews
UNION ALL
SELECT m.m + k AS review_id, review.account_id, review.film_id, review.rating, review.content, review.sentiment, changed_at, CAST(NULL AS TIMESTAMP) FROM ins, m

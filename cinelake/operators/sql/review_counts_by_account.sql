-- Per account: distinct reviews written, 0 when none.
WITH r AS (SELECT DISTINCT review_id, account_id FROM film_reviews),
c AS (SELECT account_id, count(*) AS n FROM r GROUP BY account_id)
SELECT a.account_id, coalesce(n, 0) AS review_count
FROM accounts a LEFT JOIN c ON a.account_id = c.account_id

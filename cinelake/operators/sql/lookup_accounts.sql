-- Profiles of the accounts named as authors in the review table.
SELECT * FROM accounts WHERE account_id IN (SELECT account_id FROM film_reviews)

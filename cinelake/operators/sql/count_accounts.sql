-- All accounts and pages of 20.
SELECT count(*) AS total, CAST(ceil(count(*) / 20) AS BIGINT) AS pages FROM accounts

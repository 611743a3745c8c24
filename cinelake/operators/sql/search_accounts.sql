-- First page of 20 accounts, newest first, ties by higher id.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC, account_id DESC) AS INTEGER) AS rank, *
  FROM accounts
) WHERE rank <= 20

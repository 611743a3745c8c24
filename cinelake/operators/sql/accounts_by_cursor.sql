-- Keyset page of 20 below the largest id value: the 20 highest account ids.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY account_id DESC) AS INTEGER) AS rank, * FROM accounts
  WHERE account_id < 9223372036854775807
) WHERE rank <= 20

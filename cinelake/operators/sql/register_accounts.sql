-- Accounts plus accepted registrations: names new to the table and first in the batch, ids max + rank.
WITH ins AS (
  SELECT change_seq, changed_at, account, lower(account.username) AS name FROM change_log
  WHERE entity = 'account' AND op = 'insert'
), fresh AS (
  SELECT * FROM ins WHERE name IS NOT NULL AND name NOT IN (SELECT lower(username) FROM accounts)
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY change_seq) = 1
), num AS (SELECT row_number() OVER (ORDER BY change_seq) AS k, * FROM fresh),
m AS (SELECT max(account_id) AS m FROM accounts)
SELECT * FROM accounts
UNION ALL
SELECT m.m + k, account.username, coalesce(account.nickname, account.username), account.avatar,
  account.email, coalesce(account.role, 'USER'), CAST(coalesce(account.status, 1) AS INTEGER), changed_at, changed_at
FROM num, m

-- Every accounts row plus the batch's account inserts with ids max + rank in change order.
WITH m AS (SELECT max(account_id) AS m FROM accounts),
ins AS (SELECT row_number() OVER (ORDER BY change_seq) AS k, * FROM change_log
        WHERE entity = 'account' AND op = 'insert')
SELECT * FROM accounts
UNION ALL
SELECT m.m + k AS account_id, account.username, account.nickname, account.avatar, account.email, account.role, account.status, changed_at, changed_at FROM ins, m

-- accounts with the last account update per id overwriting its columns on every row of the id.
WITH u AS (
  SELECT target_id, arg_max(account, change_seq) AS f, arg_max(changed_at, change_seq) AS changed_at
  FROM change_log WHERE entity = 'account' AND op = 'update' GROUP BY target_id
)
SELECT t.account_id,
  t.username,
  CASE WHEN u.target_id IS NULL THEN t.nickname ELSE u.f.nickname END AS nickname,
  CASE WHEN u.target_id IS NULL THEN t.avatar ELSE u.f.avatar END AS avatar,
  CASE WHEN u.target_id IS NULL THEN t.email ELSE u.f.email END AS email,
  CASE WHEN u.target_id IS NULL THEN t.role ELSE u.f.role END AS role,
  CASE WHEN u.target_id IS NULL THEN t.status ELSE u.f.status END AS status,
  t.created_at,
  CASE WHEN u.target_id IS NULL THEN t.updated_at ELSE u.changed_at END AS updated_at
FROM accounts t LEFT JOIN u ON t.account_id = u.target_id

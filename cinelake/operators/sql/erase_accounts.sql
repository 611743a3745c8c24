-- Rows that name a deleted account, and rows left, per table.
WITH erased AS (
  SELECT DISTINCT target_id AS id FROM change_log WHERE entity = 'account' AND op = 'delete' AND target_id IS NOT NULL
), names AS (
  SELECT 'user_' || id AS name FROM erased UNION ALL SELECT 'user-' || id FROM erased
), counts AS (
  SELECT 'accounts' AS table_name, count(*) AS n, count(*) FILTER (account_id IN (FROM erased)) AS removed FROM accounts
  UNION ALL SELECT 'film_reviews', count(*), count(*) FILTER (account_id IN (FROM erased)) FROM film_reviews
  UNION ALL SELECT 'kg_nodes', count(*), count(*) FILTER (lower(trim(node_id)) IN (FROM names)) FROM kg_nodes
  UNION ALL SELECT 'kg_edges', count(*),
    count(*) FILTER (lower(trim(source)) IN (FROM names) OR lower(trim(target)) IN (FROM names)) FROM kg_edges
)
SELECT table_name, removed AS rows_removed, n - removed AS rows_after FROM counts

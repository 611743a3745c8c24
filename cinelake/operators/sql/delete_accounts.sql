-- accounts without the ids named by the batch's account deletes.
SELECT * FROM accounts WHERE account_id NOT IN (
  SELECT target_id FROM change_log WHERE entity = 'account' AND op = 'delete' AND target_id IS NOT NULL)

-- film_catalog without the ids named by the batch's film deletes.
SELECT * FROM film_catalog WHERE film_id NOT IN (
  SELECT target_id FROM change_log WHERE entity = 'film' AND op = 'delete' AND target_id IS NOT NULL)

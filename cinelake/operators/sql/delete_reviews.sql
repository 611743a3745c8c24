-- film_reviews without the ids named by the batch's review deletes.
SELECT * FROM film_reviews WHERE review_id NOT IN (
  SELECT target_id FROM change_log WHERE entity = 'review' AND op = 'delete' AND target_id IS NOT NULL)

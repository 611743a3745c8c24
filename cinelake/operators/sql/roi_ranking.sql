-- Top 10 snapshot films by revenue / budget with revenue > 0 and budget >= 10000.
WITH s AS (
  SELECT film_id, max(title) AS title, max(budget) AS budget, max(revenue) AS revenue,
    max(poster_path) AS poster_path
  FROM film_catalog GROUP BY film_id
), r AS (
  SELECT *, revenue - budget AS profit, CAST(revenue AS DOUBLE) / budget AS roi_ratio
  FROM s WHERE revenue > 0 AND budget >= 10000
), k AS (
  SELECT CAST(row_number() OVER (ORDER BY roi_ratio DESC, film_id) AS INTEGER) AS rank, * FROM r
)
SELECT rank, film_id, title, budget, revenue, profit, roi_ratio, poster_path FROM k WHERE rank <= 10

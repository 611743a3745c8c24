-- Rows, mean budget and total revenue of the 'en' slice of film_meta, unclean.
SELECT original_language, count(*) AS movie_count, avg(budget) AS avg_budget,
  sum(revenue) AS total_revenue
FROM film_meta WHERE original_language = 'en' GROUP BY original_language

-- Raw rows with revenue and budget above zero: rows, sums and mean rating (2 dp, half-up).
SELECT count(*) AS movie_count, CAST(sum(revenue) AS BIGINT) AS total_revenue,
  CAST(sum(budget) AS BIGINT) AS total_budget,
  CAST(round(CAST(CAST(avg(vote_average) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_rating
FROM film_catalog WHERE revenue > 0 AND budget > 0

-- Illustrative regional split (0.34 / 0.12 / 0.54) of snapshot revenue, cost and ROI, in millions.
WITH s AS (SELECT film_id, max(budget) AS b, max(revenue) AS r FROM film_catalog GROUP BY film_id)
SELECT film_id,
  CASE WHEN r IS NULL OR b IS NULL THEN 0.0 ELSE CAST(round(CAST(CAST(CAST(r AS DOUBLE) / 1e6 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS global_musd,
  CASE WHEN r IS NULL OR b IS NULL THEN 0.0 ELSE CAST(round(CAST(CAST(CAST(r AS DOUBLE) * CAST(0.34 AS DOUBLE) / 1e6 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS na_musd,
  CASE WHEN r IS NULL OR b IS NULL THEN 0.0 ELSE CAST(round(CAST(CAST(CAST(r AS DOUBLE) * CAST(0.12 AS DOUBLE) / 1e6 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS china_musd,
  CASE WHEN r IS NULL OR b IS NULL THEN 0.0 ELSE CAST(round(CAST(CAST(CAST(r AS DOUBLE) * CAST(0.54 AS DOUBLE) / 1e6 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS other_musd,
  CASE WHEN r IS NULL OR b IS NULL THEN 0.0 ELSE CAST(round(CAST(CAST(CAST(b AS DOUBLE) / 1e6 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS cost_musd,
  CASE WHEN r IS NOT NULL AND b > 0 THEN CAST(round(CAST(CAST(CAST(r AS DOUBLE) / b AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS roi
FROM s

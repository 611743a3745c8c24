-- Films, money and ratings per actor or director; repeated credits count once.
WITH credits AS (
  SELECT film_id, cast_id AS person_id, cast_name AS name, 1 AS acted, 0 AS directed FROM film_cast
  UNION ALL SELECT film_id, director_id, director_name, 0, 1 FROM film_directors
),
names AS (
  SELECT person_id, max(nullif(regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')) AS person_name
  FROM credits GROUP BY person_id
),
films AS (
  SELECT film_id, max(release_date) AS released, max(budget) AS budget, max(revenue) AS revenue,
    max(vote_average) AS vote_average FROM film_catalog GROUP BY film_id
),
parts AS (SELECT person_id, film_id, max(acted) AS acted, max(directed) AS directed FROM credits GROUP BY ALL)
SELECT person_id, any_value(person_name) AS person_name, count(*) AS films,
  CAST(sum(acted) AS BIGINT) AS acted_films, CAST(sum(directed) AS BIGINT) AS directed_films,
  CAST(min(year(released)) AS INTEGER) AS first_year, CAST(max(year(released)) AS INTEGER) AS last_year,
  count(*) FILTER (revenue > 0 AND budget >= 10000) AS roi_films,
  CAST(coalesce(sum(budget) FILTER (revenue > 0 AND budget >= 10000), 0) AS BIGINT) AS total_budget,
  CAST(coalesce(sum(revenue) FILTER (revenue > 0 AND budget >= 10000), 0) AS BIGINT) AS total_revenue,
  sum(revenue) FILTER (revenue > 0 AND budget >= 10000) / sum(budget) FILTER (revenue > 0 AND budget >= 10000) AS roi,
  avg(vote_average) AS avg_rating
FROM parts JOIN films USING (film_id) JOIN names USING (person_id) GROUP BY person_id

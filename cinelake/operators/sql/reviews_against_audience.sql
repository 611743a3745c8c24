-- Every review beside the audience ratings that its film had when the review was written.
WITH reviews AS (SELECT DISTINCT ON (review_id) * FROM film_reviews)
SELECT review_id, any_value(v.account_id) AS account_id, any_value(v.film_id) AS film_id,
  any_value(v.created_at) AS created_at, any_value(v.rating) AS rating, count(r.film_id) AS audience_count,
  2 * sum(r.rating) FILTER (NOT isnan(r.rating)) / count(r.film_id) AS audience_avg_on_ten,
  any_value(CASE WHEN NOT isnan(v.rating) THEN v.rating END)
    - 2 * sum(r.rating) FILTER (NOT isnan(r.rating)) / count(r.film_id) AS gap
FROM reviews v LEFT JOIN audience_ratings r ON r.film_id = v.film_id AND r.rated_at <= v.created_at
GROUP BY review_id

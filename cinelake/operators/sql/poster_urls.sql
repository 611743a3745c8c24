-- Three candidate poster URLs per snapshot film (w500), or one placeholder.
WITH s AS (SELECT film_id, max(poster_path) AS raw FROM film_catalog GROUP BY film_id),
t AS (
  SELECT film_id, raw, trim(raw, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||' '||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)) AS p
  FROM s
), parsed AS (
  SELECT *, regexp_matches(p, '^https?://') AS is_url,
    regexp_extract(p, '^https?://([^/:?#]*)', 1) AS host,
    regexp_extract(p, '^https?://[^/?#]*([^?#]*)', 1) AS path
  FROM t
), cut AS (
  SELECT *, CASE WHEN is_url AND (host LIKE '%tmdb.org%' OR host LIKE '%b-cdn.net%')
      AND regexp_matches(path, '/t/p/[^/]*/')
    THEN regexp_extract(path, '/t/p/[^/]*(/.*)$', 1) END AS file_part
  FROM parsed
), clean AS (
  SELECT film_id, raw, p,
    coalesce(file_part, CASE WHEN starts_with(p, '/') THEN p ELSE '/' || p END) AS c FROM cut
)
SELECT film_id, 1 AS candidate, '/default-movie-poster.png' AS url FROM clean
  WHERE raw IS NULL OR p = '' OR p = 'null'
UNION ALL
SELECT film_id, k AS candidate,
  CASE k WHEN 1 THEN 'https://tmdb-image-prod.b-cdn.net' WHEN 2 THEN 'https://image.tmdb.org'
    ELSE '/tmdb-proxy' END || '/t/p/w500' || c AS url
FROM clean, (VALUES (1), (2), (3)) v(k)
WHERE NOT (raw IS NULL OR p = '' OR p = 'null')

-- Every resolved edge from both of its ends.
WITH nn AS (
  SELECT CASE WHEN regexp_full_match(trim(node_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)), '-?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(floor(CAST(trim(node_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)) AS DOUBLE) + 0.5) AS BIGINT) AS VARCHAR) ELSE trim(node_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)) END AS node_id, node_id AS raw_id, label, trim(node_type, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)) AS node_type, size_score,
    year, vote_average, seq
  FROM kg_nodes
  WHERE node_id IS NOT NULL AND trim(node_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)) <> '' AND node_type IS NOT NULL AND node_type <> ''
),
ne AS (
  SELECT CASE WHEN regexp_full_match(trim(source, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)), '-?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(floor(CAST(trim(source, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)) AS DOUBLE) + 0.5) AS BIGINT) AS VARCHAR) ELSE trim(source, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)) END AS source, CASE WHEN regexp_full_match(trim(target, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)), '-?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(floor(CAST(trim(target, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)) AS DOUBLE) + 0.5) AS BIGINT) AS VARCHAR) ELSE trim(target, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)) END AS target, trim(rel, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)) AS rel, weight, edge_desc
  FROM kg_edges
  WHERE trim(rel, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)) IN ('ACTED_IN', 'DIRECTED', 'HAS_GENRE', 'PRODUCED_BY', 'RATED') AND trim(source, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)) <> '' AND trim(target, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)) <> ''
),
rc AS (
  SELECT id, count(*) FILTER (WHERE ps) AS ps, count(*) FILTER (WHERE mv) AS mv FROM (
    SELECT source AS id, rel IN ('ACTED_IN', 'DIRECTED') AS ps, rel IN ('HAS_GENRE', 'PRODUCED_BY') AS mv FROM ne
    UNION ALL
    SELECT target, false, rel IN ('ACTED_IN', 'DIRECTED', 'RATED') FROM ne
  ) WHERE ps OR mv GROUP BY id
),
g AS (
  SELECT node_id, arg_min(struct_pack(node_type := node_type, label := label, size_score := size_score, year := year, vote_average := vote_average), seq) AS first_row,
    arg_min(struct_pack(node_type := node_type, label := label, size_score := size_score, year := year, vote_average := vote_average), seq) FILTER (WHERE node_type = 'Person') AS person_row, arg_min(struct_pack(node_type := node_type, label := label, size_score := size_score, year := year, vote_average := vote_average), seq) FILTER (WHERE node_type = 'Movie') AS movie_row, arg_min(struct_pack(node_type := node_type, label := label, size_score := size_score, year := year, vote_average := vote_average), seq) FILTER (WHERE node_type = 'Company') AS company_row, arg_min(struct_pack(node_type := node_type, label := label, size_score := size_score, year := year, vote_average := vote_average), seq) FILTER (WHERE node_type = 'Genre') AS genre_row, arg_min(struct_pack(node_type := node_type, label := label, size_score := size_score, year := year, vote_average := vote_average), seq) FILTER (WHERE node_type = 'User') AS user_row
  FROM nn GROUP BY node_id
), g2 AS (
  SELECT g.*, coalesce(rc.ps, 0) AS ps, coalesce(rc.mv, 0) AS mv,
    CAST(person_row IS NOT NULL AS INTEGER) + CAST(movie_row IS NOT NULL AS INTEGER)
      + CAST(company_row IS NOT NULL AS INTEGER) + CAST(genre_row IS NOT NULL AS INTEGER)
      + CAST(user_row IS NOT NULL AS INTEGER) AS n_valid
  FROM g LEFT JOIN rc ON rc.id = g.node_id
), gu AS (
  SELECT *, n_valid = 2 AND genre_row IS NOT NULL AND user_row IS NOT NULL AS only_gu FROM g2
), cand AS (
  SELECT node_id AS raw_id, node_id AS resolved, first_row AS r FROM gu
    WHERE n_valid <= 1 AND first_row.node_type IN ('Movie', 'Person', 'Company', 'Genre', 'User')
  UNION ALL SELECT node_id, node_id, user_row FROM gu WHERE only_gu
  UNION ALL SELECT node_id,
      CASE WHEN movie_row IS NOT NULL AND NOT ps > mv THEN node_id || '__kg_pe' ELSE node_id END, person_row
    FROM gu WHERE n_valid > 1 AND NOT only_gu AND person_row IS NOT NULL
  UNION ALL SELECT node_id,
      CASE WHEN person_row IS NOT NULL AND ps > mv THEN node_id || '__kg_mv' ELSE node_id END, movie_row
    FROM gu WHERE n_valid > 1 AND NOT only_gu AND movie_row IS NOT NULL
  UNION ALL SELECT node_id,
      CASE WHEN person_row IS NOT NULL OR movie_row IS NOT NULL THEN node_id || '__kg_co' ELSE node_id END,
      company_row
    FROM gu WHERE n_valid > 1 AND NOT only_gu AND company_row IS NOT NULL
), rn AS (
  SELECT resolved AS node_id, raw_id, r.node_type AS node_type,
    trim(CASE WHEN r.label IS NULL OR r.label = '' THEN resolved ELSE r.label END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)) AS label,
    CASE WHEN r.size_score IS NULL OR isnan(r.size_score) THEN 0.0 ELSE greatest(r.size_score, 0.0) END
      AS size_score,
    TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(r.year, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(r.year, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)) AS DOUBLE)) THEN TRY_CAST(trim(r.year, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)) AS DOUBLE) END) AS INTEGER) AS year,
    CASE WHEN regexp_full_match(trim(r.vote_average, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(r.vote_average, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)) AS DOUBLE)) THEN TRY_CAST(trim(r.vote_average, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)) AS DOUBLE) END AS vote_average
  FROM cand
),
lk AS (
  SELECT raw_id AS ends,
    max(node_id) FILTER (WHERE node_id <> raw_id AND node_type = 'Person') AS as_person,
    max(node_id) FILTER (WHERE node_id <> raw_id AND node_type = 'Movie') AS as_film,
    max(node_id) FILTER (WHERE node_id <> raw_id AND node_type = 'Company') AS as_company,
    bool_or(node_id = raw_id) AS bare
  FROM rn GROUP BY raw_id
), roles AS (
  SELECT *,
    CASE WHEN rel IN ('ACTED_IN', 'DIRECTED') THEN 'person'
      WHEN rel IN ('HAS_GENRE', 'PRODUCED_BY') THEN 'film' ELSE 'other' END AS sr,
    CASE WHEN rel IN ('ACTED_IN', 'DIRECTED', 'RATED') THEN 'film'
      WHEN rel = 'PRODUCED_BY' THEN 'company' ELSE 'other' END AS tr
  FROM ne
), re AS (
  SELECT
    coalesce(CASE e.sr WHEN 'person' THEN s.as_person WHEN 'film' THEN s.as_film
      WHEN 'company' THEN s.as_company END, CASE WHEN s.bare THEN e.source END) AS source,
    coalesce(CASE e.tr WHEN 'person' THEN t.as_person WHEN 'film' THEN t.as_film
      WHEN 'company' THEN t.as_company END, CASE WHEN t.bare THEN e.target END) AS target,
    e.rel, CASE WHEN isfinite(e.weight) THEN e.weight ELSE 1.0 END AS weight,
    coalesce(trim(e.edge_desc, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)||chr(65279)), '') AS edge_desc
  FROM roles e JOIN lk s ON s.ends = e.source JOIN lk t ON t.ends = e.target
), edges_out AS (
  SELECT * FROM re WHERE source IS NOT NULL AND target IS NOT NULL
)
SELECT source AS node, target AS neighbour, 'out' AS direction, rel, weight, edge_desc FROM edges_out
UNION ALL SELECT target, source, 'in', rel, weight, edge_desc FROM edges_out

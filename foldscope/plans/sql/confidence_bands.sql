WITH f AS (
  SELECT dataset, left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4) AS id, content
  FROM structure_files WHERE ends_with(path, '.pdb')
), l AS (
  SELECT dataset, id, regexp_replace(unnest(string_split(content, chr(10))), '\r$', '') AS line FROM f
), a AS (
  SELECT dataset, id,
         CASE WHEN length(line) >= 66 AND regexp_full_match(trim(substr(line, 61, 6)), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(trim(substr(line, 61, 6)) AS DOUBLE) END AS c
  FROM l WHERE starts_with(line, 'ATOM') AND substr(line, 13, 4) = ' CA ' AND regexp_full_match(trim(substr(line, 23, 4)), '-?[0-9]+')
), r AS (
  SELECT dataset, CASE WHEN c > 90 THEN 'very_high' WHEN c > 70 THEN 'confident' WHEN c > 50 THEN 'low' ELSE 'very_low' END AS band, count(*) AS n_residues
  FROM a WHERE c IS NOT NULL GROUP BY ALL
), m AS (SELECT dataset, id, avg(c) AS c FROM a GROUP BY ALL),
s AS (
  SELECT dataset, CASE WHEN c > 90 THEN 'very_high' WHEN c > 70 THEN 'confident' WHEN c > 50 THEN 'low' ELSE 'very_low' END AS band, count(*) AS n_structures
  FROM m WHERE c IS NOT NULL GROUP BY ALL
)
SELECT coalesce(r.dataset, s.dataset) AS dataset, coalesce(r.band, s.band) AS band,
       coalesce(n_residues, 0) AS n_residues, coalesce(n_structures, 0) AS n_structures
FROM r FULL JOIN s ON r.dataset = s.dataset AND r.band = s.band

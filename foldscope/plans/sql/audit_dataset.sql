WITH i AS (
  SELECT DISTINCT dataset, left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4) AS id
  FROM structure_files WHERE ends_with(path, '.pdb')
), o AS (SELECT DISTINCT ON (key) dataset, key FROM output_objects),
r AS (
  SELECT dataset, CASE WHEN starts_with(key, 's3a://' || dataset || '-results/') THEN substr(key, length('s3a://' || dataset || '-results/') + 1) ELSE key END AS rest FROM o
), k AS (
  SELECT dataset, 'segment' AS kind, left(rest, length(rest) - 12) AS id FROM r WHERE ends_with(rest, '_segment.tsv')
  UNION ALL SELECT dataset, 'search', left(rest, length(rest) - 11) FROM r WHERE ends_with(rest, '_search.tsv')
  UNION ALL SELECT dataset, 'parsed', left(rest, length(rest) - 7) FROM r WHERE ends_with(rest, '.parsed')
), f AS (
  SELECT i.dataset, i.id,
         EXISTS (SELECT 1 FROM k WHERE k.dataset = i.dataset AND k.id = i.id AND k.kind = 'segment') AS g,
         EXISTS (SELECT 1 FROM k WHERE k.dataset = i.dataset AND k.id = i.id AND k.kind = 'search') AS s,
         EXISTS (SELECT 1 FROM k WHERE k.dataset = i.dataset AND k.id = i.id AND k.kind = 'parsed') AS p
  FROM i
), c AS (
  SELECT dataset, count(*) AS n_inputs, count(*) FILTER (WHERE NOT g) AS missing_segment, count(*) FILTER (WHERE NOT s) AS missing_search,
         count(*) FILTER (WHERE NOT p) AS missing_parsed, count(*) FILTER (WHERE s <> p) AS mismatch
  FROM f GROUP BY dataset
), n AS (
  SELECT dataset, count(DISTINCT id) FILTER (WHERE kind = 'segment') AS n_segment, count(DISTINCT id) FILTER (WHERE kind = 'search') AS n_search,
         count(DISTINCT id) FILTER (WHERE kind = 'parsed') AS n_parsed
  FROM k GROUP BY dataset
)
SELECT c.dataset, n_inputs, coalesce(n_segment, 0) AS n_segment, coalesce(n_search, 0) AS n_search, coalesce(n_parsed, 0) AS n_parsed,
       missing_segment, missing_search, missing_parsed,
       CASE WHEN missing_segment = 0 AND missing_search = 0 AND missing_parsed = 0 THEN 'complete'
            WHEN missing_segment > 0 OR missing_search <> missing_parsed THEN 'failed' ELSE 'needs_spot_check' END AS verdict,
       mismatch = 0 AS same_missing_ids
FROM c LEFT JOIN n USING (dataset)

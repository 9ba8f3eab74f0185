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
)
SELECT i.dataset, t.kind, i.id
FROM i, (VALUES ('segment'), ('search'), ('parsed')) AS t(kind)
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.dataset = i.dataset AND k.kind = t.kind AND k.id = i.id)

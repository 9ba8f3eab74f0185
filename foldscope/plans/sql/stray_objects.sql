WITH i AS (
  SELECT DISTINCT dataset, left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4) AS id
  FROM structure_files WHERE ends_with(path, '.pdb')
), o AS (SELECT DISTINCT ON (key) dataset, key, size_bytes FROM output_objects),
r AS (
  SELECT dataset, key, size_bytes, CASE WHEN starts_with(key, 's3a://' || dataset || '-results/') THEN substr(key, length('s3a://' || dataset || '-results/') + 1) ELSE key END AS rest FROM o
), k AS (
  SELECT dataset, key, size_bytes,
         CASE WHEN ends_with(rest, '_segment.tsv') THEN left(rest, length(rest) - 12)
              WHEN ends_with(rest, '_search.tsv') THEN left(rest, length(rest) - 11)
              WHEN ends_with(rest, '.parsed') THEN left(rest, length(rest) - 7) END AS id
  FROM r
)
SELECT dataset, key, size_bytes,
       CASE WHEN id IS NULL THEN 'unknown_kind' ELSE 'no_input' END AS reason
FROM k
WHERE id IS NULL OR NOT EXISTS (SELECT 1 FROM i WHERE i.dataset = k.dataset AND i.id = k.id)

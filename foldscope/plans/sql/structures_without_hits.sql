WITH seg AS (
  SELECT DISTINCT ON (dataset, filename) dataset, filename, ndom, result FROM segment_rows ORDER BY dataset, filename, batch_id, row_no
), hit AS (
  SELECT dataset, split_part(query, '_merizo_', 1) AS id,
         bool_or(coalesce(json_valid(metadata) AND json_type(metadata) = 'OBJECT' AND json_type(metadata, '$.cath') = 'VARCHAR', false)) AS has_class
  FROM search_hits GROUP BY ALL
)
SELECT s.dataset, s.filename AS id, s.ndom,
       CASE WHEN coalesce(trim(s.result), '') = '' THEN 'no_domains' WHEN h.has_class IS NULL THEN 'no_hits' ELSE 'bad_metadata' END AS reason
FROM seg s LEFT JOIN hit h ON h.dataset = s.dataset AND h.id = s.filename
WHERE NOT coalesce(h.has_class, false)

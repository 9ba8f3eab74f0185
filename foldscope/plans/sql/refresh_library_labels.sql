WITH h AS (SELECT DISTINCT ON (batch_id, row_no) * FROM search_hits),
r AS (
  SELECT h.dataset, split_part(query, '_merizo_', 1) AS id,
         CASE WHEN json_valid(h.metadata) AND json_type(h.metadata) = 'OBJECT' AND json_type(h.metadata, '$.cath') = 'VARCHAR' THEN json_extract_string(h.metadata, '$.cath') END AS old,
         CASE WHEN json_valid(l.metadata) AND json_type(l.metadata) = 'OBJECT' AND json_type(l.metadata, '$.cath') = 'VARCHAR' THEN json_extract_string(l.metadata, '$.cath') END AS new,
         CASE WHEN regexp_full_match(dom_plddt, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(dom_plddt AS DECIMAL(38,12)) END AS v
  FROM h LEFT JOIN fold_library l ON l.target = h.target
), c AS (
  SELECT dataset, id, '{' || string_agg('"' || new || '":' || n, ',' ORDER BY new) || '}' AS class_counts
  FROM (SELECT dataset, id, new, count(*) AS n FROM r WHERE new IS NOT NULL GROUP BY ALL) GROUP BY dataset, id
), s AS (
  SELECT dataset, id, count(new) AS n_hits, count(*) FILTER (WHERE old IS DISTINCT FROM new) AS n_changed,
         CAST(sum(v) FILTER (WHERE new IS NOT NULL) AS DOUBLE) / nullif(count(v) FILTER (WHERE new IS NOT NULL), 0) AS mean_plddt
  FROM r GROUP BY dataset, id HAVING count(old) + count(new) > 0
)
SELECT s.*, coalesce(class_counts, '{}') AS class_counts FROM s LEFT JOIN c USING (dataset, id)

WITH ok AS (SELECT DISTINCT run_id FROM tool_runs WHERE exit_code = 0),
t AS (
  SELECT dataset, path, row_number() OVER (PARTITION BY dataset ORDER BY path) AS position
  FROM structure_files WHERE ends_with(path, '.pdb')
), i AS (
  SELECT DISTINCT dataset, left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4) AS id
  FROM t WHERE position <= 100
), h AS (SELECT DISTINCT ON (batch_id, row_no) * FROM search_hits WHERE batch_id IN (SELECT run_id FROM ok)),
c AS (
  SELECT dataset, split_part(query, '_merizo_', 1) AS id, json_extract_string(metadata, '$.cath') AS cath,
         CASE WHEN regexp_full_match(dom_plddt, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(dom_plddt AS DECIMAL(38,12)) END AS v
  FROM h WHERE json_valid(metadata) AND json_type(metadata) = 'OBJECT' AND json_type(metadata, '$.cath') = 'VARCHAR'
)
SELECT c.dataset, c.id, count(*) AS n_hits, count(DISTINCT cath) AS n_classes, CAST(sum(v) AS DOUBLE) / nullif(count(v), 0) AS mean_plddt
FROM c JOIN i ON i.dataset = c.dataset AND i.id = c.id GROUP BY c.dataset, c.id

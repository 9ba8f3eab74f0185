WITH h AS (
  SELECT DISTINCT ON (batch_id, row_no) * FROM search_hits
), c AS (
  SELECT dataset, split_part(query, '_merizo_', 1) AS id,
         CASE WHEN regexp_full_match(dom_plddt, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(dom_plddt AS DECIMAL(38,12)) END AS v
  FROM h
  WHERE json_valid(metadata) AND json_type(metadata) = 'OBJECT' AND json_type(metadata, '$.cath') = 'VARCHAR'
), s AS (
  SELECT dataset, id, CAST(sum(v) AS DOUBLE) / nullif(count(v), 0) AS m FROM c GROUP BY dataset, id
)
SELECT dataset, count(*) AS n_structures, avg(m) AS mean_plddt, stddev_pop(m) AS plddt_std
FROM s WHERE m IS NOT NULL GROUP BY dataset

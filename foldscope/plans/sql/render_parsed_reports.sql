WITH h AS (SELECT DISTINCT ON (batch_id, row_no) * FROM search_hits),
c AS (
  SELECT dataset, split_part(query, '_merizo_', 1) AS id, json_extract_string(metadata, '$.cath') AS cath,
         CASE WHEN regexp_full_match(dom_plddt, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(dom_plddt AS DECIMAL(38,12)) END AS v
  FROM h WHERE json_valid(metadata) AND json_type(metadata) = 'OBJECT' AND json_type(metadata, '$.cath') = 'VARCHAR'
), t AS (SELECT dataset, id, cath, count(*) AS n, sum(v) AS s, count(v) AS k FROM c GROUP BY ALL),
p AS (
  SELECT dataset, id, CAST(sum(s) AS DOUBLE) / nullif(sum(k), 0) AS m, string_agg(cath || ',' || n, chr(10) ORDER BY cath) AS body
  FROM t GROUP BY dataset, id
)
SELECT dataset, id || '.parsed' AS key,
       CASE WHEN m IS NULL OR m = 0 THEN '#' || id || ' Results.mean plddt: 0' ELSE '#' || id || ' Results. mean plddt: ' || CAST(m AS VARCHAR) END
       || chr(10) || 'cath_id,count' || chr(10) || body AS content
FROM p

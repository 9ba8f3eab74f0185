WITH h AS (SELECT DISTINCT ON (batch_id, row_no) * FROM search_hits),
s AS (
  SELECT dataset, json_extract_string(metadata, '$.cath') AS cath, count(*) AS n
  FROM h WHERE json_valid(metadata) AND json_type(metadata) = 'OBJECT' AND json_type(metadata, '$.cath') = 'VARCHAR'
  GROUP BY ALL
)
SELECT dataset, 'cath_code,count' || chr(10) || string_agg(cath || ',' || n, chr(10) ORDER BY cath) AS content FROM s GROUP BY dataset

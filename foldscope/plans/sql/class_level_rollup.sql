WITH h AS (SELECT DISTINCT ON (batch_id, row_no) * FROM search_hits),
c AS (
  SELECT dataset, string_split(json_extract_string(metadata, '$.cath'), '.') AS parts
  FROM h WHERE json_valid(metadata) AND json_type(metadata) = 'OBJECT' AND json_type(metadata, '$.cath') = 'VARCHAR'
), l AS (SELECT * FROM (VALUES (0), (1), (2), (3), (4)) AS t(level))
SELECT dataset, CAST(level AS INTEGER) AS level,
       CASE WHEN level = 0 THEN '' ELSE array_to_string(parts[1:level], '.') END AS code, count(*) AS n
FROM c, l WHERE level = 0 OR len(parts) >= level
GROUP BY ALL

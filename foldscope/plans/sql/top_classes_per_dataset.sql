WITH h AS (SELECT DISTINCT ON (batch_id, row_no) * FROM search_hits),
s AS (
  SELECT dataset, json_extract_string(metadata, '$.cath') AS cath, count(*) AS n
  FROM h WHERE json_valid(metadata) AND json_type(metadata) = 'OBJECT' AND json_type(metadata, '$.cath') = 'VARCHAR'
  GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dataset ORDER BY n DESC, cath) AS INTEGER) AS rank,
         n / sum(n) OVER (PARTITION BY dataset) AS share
  FROM s
)
SELECT dataset, rank, cath, n, share FROM r WHERE rank <= 10

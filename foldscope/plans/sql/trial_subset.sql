WITH r AS (
  SELECT dataset, path, CAST(row_number() OVER (PARTITION BY dataset ORDER BY path) AS INTEGER) AS position
  FROM structure_files WHERE ends_with(path, '.pdb')
)
SELECT dataset, path, position FROM r WHERE position <= 100

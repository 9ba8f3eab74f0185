WITH f AS (
  SELECT dataset, left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4) AS id, content
  FROM structure_files WHERE ends_with(path, '.pdb')
), l AS (
  SELECT dataset, id, regexp_replace(unnest(string_split(content, chr(10))), '\r$', '') AS line FROM f
)
SELECT dataset, id, CAST(trim(substr(line, 23, 4)) AS INTEGER) AS residue, substr(line, 18, 3) AS res_name,
       CASE WHEN length(line) >= 66 AND regexp_full_match(trim(substr(line, 61, 6)), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(trim(substr(line, 61, 6)) AS DOUBLE) END AS confidence
FROM l
WHERE starts_with(line, 'ATOM') AND substr(line, 13, 4) = ' CA ' AND regexp_full_match(trim(substr(line, 23, 4)), '-?[0-9]+')

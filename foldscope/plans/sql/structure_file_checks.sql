WITH f AS (
  SELECT dataset, path, content, ends_with(path, '.pdb') AS pdb, content = '' AS empty,
         list_transform(string_split(content, chr(10)), lambda l: regexp_replace(l, '\r$', '')) AS lines
  FROM structure_files
), c AS (
  SELECT *, list_filter(lines, lambda l: starts_with(l, 'ATOM') AND substr(l, 13, 4) = ' CA ') AS ca,
         list_filter(lines, lambda l: trim(l) <> '') AS nonblank
  FROM f
), p AS (
  SELECT dataset, path, 'not_pdb' AS problem FROM c WHERE NOT pdb
  UNION ALL SELECT dataset, path, 'empty' FROM c WHERE pdb AND empty
  UNION ALL SELECT dataset, path, 'no_atoms' FROM c WHERE pdb AND NOT empty AND len(ca) = 0
  UNION ALL SELECT dataset, path, 'truncated' FROM c WHERE pdb AND NOT empty AND coalesce(trim(nonblank[-1]), '') <> 'END'
  UNION ALL SELECT dataset, path, 'bad_confidence' FROM c WHERE pdb AND NOT empty
    AND len(list_filter(ca, lambda l: length(l) < 66 OR NOT regexp_full_match(trim(substr(l, 61, 6)), '[+-]?[0-9]+(\.[0-9]+)?'))) > 0
  UNION ALL SELECT dataset, path, 'crlf' FROM c WHERE pdb AND NOT empty AND contains(content, chr(13) || chr(10))
)
SELECT * FROM p

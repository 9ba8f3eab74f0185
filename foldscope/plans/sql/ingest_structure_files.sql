WITH f AS (SELECT dataset, path, content FROM structure_files WHERE ends_with(path, '.pdb')),
c AS (
  SELECT dataset, path, content,
         list_filter(list_transform(string_split(content, chr(10)), lambda l: regexp_replace(l, '\r$', '')),
                     lambda l: starts_with(l, 'ATOM') AND substr(l, 13, 4) = ' CA ' AND regexp_full_match(trim(substr(l, 23, 4)), '-?[0-9]+')) AS ca
  FROM f
)
SELECT dataset, path, left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4) AS id, content,
       CAST(len(list_distinct(list_transform(ca, lambda l: CAST(trim(substr(l, 23, 4)) AS INTEGER)))) AS BIGINT) AS n_residues
FROM c WHERE len(ca) > 0

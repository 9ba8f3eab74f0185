WITH s AS (
  SELECT DISTINCT ON (dataset, filename) dataset, filename, trim(result) AS r FROM segment_rows ORDER BY dataset, filename, batch_id, row_no
), v AS (
  SELECT * FROM s WHERE coalesce(r, '') <> '' AND regexp_full_match(r, '[0-9]+-[0-9]+(_[0-9]+-[0-9]+)*(,[0-9]+-[0-9]+(_[0-9]+-[0-9]+)*)*')
), d AS (
  SELECT dataset, filename, unnest(string_split(r, ',')) AS dom, generate_subscripts(string_split(r, ','), 1) AS k FROM v
), g AS (
  SELECT dataset, filename || '_merizo_' || k AS query,
         array_to_string(list_transform(string_split(dom, '_'), lambda x: CAST(split_part(x, '-', 1) AS INTEGER) || '-' || CAST(split_part(x, '-', 2) AS INTEGER)), '_') AS ranges
  FROM d
), h AS (
  SELECT DISTINCT ON (dataset, query) * FROM search_hits
  ORDER BY dataset, query, CASE WHEN regexp_full_match(trim(emb_rank), '-?[0-9]+') THEN CAST(trim(emb_rank) AS HUGEINT) END NULLS LAST, batch_id, row_no
), cat AS (
  SELECT dataset, split_part(query, '_merizo_', 1) AS id, query, coalesce(ranges, chopping) AS chopping,
         CASE WHEN regexp_full_match(dom_plddt, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(dom_plddt AS DOUBLE) END AS dom_plddt, target,
         CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' AND json_type(metadata, '$.cath') = 'VARCHAR' THEN json_extract_string(metadata, '$.cath') END AS cath
  FROM g FULL JOIN h USING (dataset, query)
), files AS (
  SELECT dataset, path, left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4) AS id, content FROM structure_files WHERE ends_with(path, '.pdb')
), lines AS (
  SELECT dataset, path, id, regexp_replace(unnest(string_split(content, chr(10))), '\r$', '') AS line FROM files
), ca AS (
  SELECT dataset, path, id, CAST(trim(substr(line, 23, 4)) AS INTEGER) AS residue,
         CASE WHEN length(line) >= 66 AND regexp_full_match(trim(substr(line, 61, 6)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(substr(line, 61, 6)) AS DOUBLE) END AS conf
  FROM lines WHERE starts_with(line, 'ATOM') AND substr(line, 13, 4) = ' CA ' AND regexp_full_match(trim(substr(line, 23, 4)), '-?[0-9]+')
), rng AS (
  SELECT dataset, filename, k, filename || '_merizo_' || k AS query, unnest(string_split(dom, '_')) AS piece FROM d
), o AS (
  SELECT ca.dataset, ca.id, residue, any_value(n) AS n, any_value(total) AS total, any_value(known) AS known, arg_min(rng.query, k) AS query
  FROM (SELECT dataset, id, residue, count(*) AS n, sum(conf) AS total, count(conf) AS known FROM ca GROUP BY ALL) ca
  LEFT JOIN rng ON rng.dataset = ca.dataset AND filename = id AND residue BETWEEN CAST(split_part(piece, '-', 1) AS INTEGER) AND CAST(split_part(piece, '-', 2) AS INTEGER)
  GROUP BY ca.dataset, ca.id, residue
), m AS (
  SELECT *, row_number() OVER c = 1 OR query IS DISTINCT FROM lag(query) OVER c AS starts FROM o WINDOW c AS (PARTITION BY dataset, id ORDER BY residue)
), z AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY dataset, id ORDER BY residue) AS region_no FROM m)
SELECT z.dataset, z.id, CAST(region_no AS INTEGER) AS region_no, min(residue) AS start_res, max(residue) AS end_res, CAST(sum(n) AS BIGINT) AS n_residues,
       any_value(z.query) AS query, any_value(cat.cath) AS cath, sum(total) / nullif(sum(known), 0) AS mean_confidence
FROM z LEFT JOIN cat ON cat.dataset = z.dataset AND cat.query = z.query GROUP BY z.dataset, z.id, region_no

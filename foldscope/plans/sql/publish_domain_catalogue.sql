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
)
SELECT dataset, split_part(query, '_merizo_', 1) AS id, query, coalesce(ranges, chopping) AS chopping,
       CASE WHEN regexp_full_match(dom_plddt, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(dom_plddt AS DOUBLE) END AS dom_plddt, target,
       CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' AND json_type(metadata, '$.cath') = 'VARCHAR' THEN json_extract_string(metadata, '$.cath') END AS cath
FROM g FULL JOIN h USING (dataset, query)

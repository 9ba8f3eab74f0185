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
), p AS (
  SELECT dataset, id, CASE WHEN af THEN split_part(id, '-', 2) ELSE id END AS protein,
         CASE WHEN af THEN 200 * (CAST(substr(split_part(id, '-', 3), 2) AS BIGINT) - 1) ELSE 0 END AS off, len
  FROM (SELECT dataset, id, regexp_full_match(id, 'AF-[^-]+-F[0-9]+-model_v[0-9]+') AS af, max(residue) AS len FROM ca GROUP BY ALL)
  WHERE (dataset, id) IN (SELECT (dataset, filename) FROM segment_rows) OR (dataset, id) IN (SELECT (dataset, id) FROM cat)
), e AS (
  SELECT cat.*, protein, off + (1 + len) / 2 AS centre,
         CASE WHEN regexp_full_match(chopping, '[0-9]+-[0-9]+(_[0-9]+-[0-9]+)*') THEN list_transform(regexp_split_to_array(chopping, '[-_]'), lambda x: CAST(x AS BIGINT)) END AS ends, off
  FROM cat JOIN p USING (dataset, id)
), m AS (SELECT *, off + (list_min(ends) + list_max(ends)) / 2 AS middle FROM e), k AS (
  SELECT * FROM m WHERE NOT EXISTS (
    SELECT 1 FROM p WHERE p.dataset = m.dataset AND p.protein = m.protein AND p.id <> m.id AND m.middle BETWEEN p.off + 1 AND p.off + p.len
    AND (abs(p.off + (1 + p.len) / 2 - m.middle) < abs(m.centre - m.middle) OR (abs(p.off + (1 + p.len) / 2 - m.middle) = abs(m.centre - m.middle) AND p.id < m.id)))
), c AS (
  SELECT dataset, protein, '{' || string_agg('"' || cath || '":' || n, ',' ORDER BY cath) || '}' AS class_counts
  FROM (SELECT dataset, protein, cath, count(*) AS n FROM k WHERE cath IS NOT NULL GROUP BY ALL) GROUP BY ALL
), n AS (SELECT dataset, protein, count(*) AS n_domains, avg(dom_plddt) AS mean_plddt FROM k GROUP BY ALL)
SELECT dataset, protein, count(*) AS n_parts, coalesce(any_value(n_domains), 0) AS n_domains, any_value(mean_plddt) AS mean_plddt, coalesce(any_value(class_counts), '{}') AS class_counts
FROM p LEFT JOIN n USING (dataset, protein) LEFT JOIN c USING (dataset, protein) GROUP BY dataset, protein

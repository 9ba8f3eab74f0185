WITH s AS (
  SELECT DISTINCT ON (dataset, filename) dataset, filename, trim(result) AS r FROM segment_rows ORDER BY dataset, filename, batch_id, row_no
), v AS (
  SELECT * FROM s WHERE coalesce(r, '') <> '' AND regexp_full_match(r, '[0-9]+-[0-9]+(_[0-9]+-[0-9]+)*(,[0-9]+-[0-9]+(_[0-9]+-[0-9]+)*)*')
), d AS (
  SELECT dataset, filename, generate_subscripts(string_split(r, ','), 1) AS k FROM v
), h AS (
  SELECT DISTINCT ON (dataset, query) * FROM search_hits
  ORDER BY dataset, query, CASE WHEN regexp_full_match(trim(emb_rank), '-?[0-9]+') THEN CAST(trim(emb_rank) AS HUGEINT) END NULLS LAST, batch_id, row_no
), c AS (
  SELECT dataset, query, json_extract_string(metadata, '$.cath') AS cath FROM h
  WHERE json_valid(metadata) AND json_type(metadata) = 'OBJECT' AND json_type(metadata, '$.cath') = 'VARCHAR'
), a AS (
  SELECT d.dataset, filename, string_agg(coalesce(cath, '-'), '|' ORDER BY k) AS architecture, count(*) AS n_domains
  FROM d LEFT JOIN c ON c.dataset = d.dataset AND c.query = filename || '_merizo_' || k
  GROUP BY d.dataset, filename HAVING count(*) > 1 AND count(cath) > 0
), n AS (SELECT dataset, architecture, max(n_domains) AS n_domains, count(*) AS n_structures FROM a GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY architecture) AS n_datasets FROM n

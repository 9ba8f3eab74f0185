WITH s AS (
  SELECT DISTINCT ON (dataset, filename) dataset, filename, trim(result) AS r FROM segment_rows ORDER BY dataset, filename, batch_id, row_no
), v AS (
  SELECT * FROM s WHERE coalesce(r, '') <> '' AND regexp_full_match(r, '[0-9]+-[0-9]+(_[0-9]+-[0-9]+)*(,[0-9]+-[0-9]+(_[0-9]+-[0-9]+)*)*')
), d AS (
  SELECT dataset, filename, unnest(string_split(r, ',')) AS dom, generate_subscripts(string_split(r, ','), 1) AS k FROM v
), g AS (
  SELECT dataset, filename, k, unnest(string_split(dom, '_')) AS rng, generate_subscripts(string_split(dom, '_'), 1) AS j FROM d
)
SELECT dataset, filename || '_merizo_' || k AS query, CAST(k AS INTEGER) AS domain_no, CAST(j AS INTEGER) AS range_no,
       CAST(split_part(rng, '-', 1) AS INTEGER) AS start_res, CAST(split_part(rng, '-', 2) AS INTEGER) AS end_res
FROM g

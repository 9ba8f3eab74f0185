WITH r AS (SELECT DISTINCT ON (run_id) * FROM tool_runs),
rf AS (SELECT run_id, attempt, exit_code, unnest(paths) AS path FROM r),
po AS (
  SELECT path, bool_or(exit_code = 0) AS ok,
         count(DISTINCT run_id) FILTER (WHERE attempt >= 1 AND exit_code IS NOT NULL AND exit_code <> 0) AS solo_failures
  FROM rf GROUP BY path
), st AS (
  SELECT s.dataset, CASE WHEN coalesce(po.ok, false) THEN 'ok' WHEN coalesce(po.solo_failures, 0) >= 3 THEN 'failed' ELSE 'pending' END AS status
  FROM structure_files s LEFT JOIN po ON po.path = s.path WHERE ends_with(s.path, '.pdb')
), h AS (SELECT DISTINCT ON (batch_id, row_no) * FROM search_hits),
c AS (
  SELECT dataset, split_part(query, '_merizo_', 1) AS id, json_extract_string(metadata, '$.cath') AS cath,
         CASE WHEN regexp_full_match(dom_plddt, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(dom_plddt AS DECIMAL(38,12)) END AS v
  FROM h WHERE json_valid(metadata) AND json_type(metadata) = 'OBJECT' AND json_type(metadata, '$.cath') = 'VARCHAR'
), sm AS (SELECT dataset, id, CAST(sum(v) AS DOUBLE) / nullif(count(v), 0) AS m FROM c GROUP BY dataset, id),
ds AS (SELECT dataset, avg(m) AS mean_plddt, stddev_pop(m) AS plddt_std FROM sm WHERE m IS NOT NULL GROUP BY dataset),
f AS (SELECT dataset, count(*) AS files, count(*) FILTER (WHERE ends_with(path, '.pdb')) AS structures FROM structure_files GROUP BY dataset),
s2 AS (SELECT dataset, count(*) FILTER (WHERE status = 'ok') AS ok_files, count(*) FILTER (WHERE status = 'failed') AS failed_files,
              count(*) FILTER (WHERE status = 'pending') AS pending_files FROM st GROUP BY dataset),
pr AS (SELECT dataset, count(DISTINCT filename) AS processed FROM segment_rows GROUP BY dataset),
cl AS (SELECT dataset, count(*) AS classified FROM sm GROUP BY dataset),
nc AS (SELECT dataset, count(DISTINCT cath) AS n_classes FROM c GROUP BY dataset)
SELECT f.dataset, f.files, f.structures, coalesce(ok_files, 0) AS ok_files, coalesce(failed_files, 0) AS failed_files,
       coalesce(pending_files, 0) AS pending_files, coalesce(processed, 0) AS processed, coalesce(classified, 0) AS classified,
       coalesce(n_classes, 0) AS n_classes, mean_plddt, plddt_std
FROM f LEFT JOIN s2 USING (dataset) LEFT JOIN pr USING (dataset) LEFT JOIN cl USING (dataset) LEFT JOIN nc USING (dataset) LEFT JOIN ds USING (dataset)

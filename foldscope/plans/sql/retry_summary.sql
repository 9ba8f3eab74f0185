WITH r AS (SELECT DISTINCT ON (run_id) * FROM tool_runs),
f AS (SELECT dataset, run_id, attempt, exit_code, unnest(paths) AS path FROM r),
p AS (
  SELECT dataset, path, bool_or(attempt >= 1 AND exit_code = 0) AS recovered, bool_or(exit_code = 0) AS ok,
         count(*) FILTER (WHERE attempt >= 1 AND exit_code IS NOT NULL AND exit_code <> 0) AS solo_failures
  FROM f GROUP BY ALL
), pp AS (
  SELECT dataset, count(*) FILTER (WHERE recovered) AS recovered_files,
         count(*) FILTER (WHERE NOT coalesce(ok, false) AND solo_failures >= 3) AS exhausted_files
  FROM p GROUP BY dataset
), rr AS (
  SELECT dataset, count(*) FILTER (WHERE attempt = 0) AS batches,
         count(*) FILTER (WHERE attempt = 0 AND exit_code IS NOT NULL AND exit_code <> 0) AS failed_batches,
         count(*) FILTER (WHERE attempt >= 1) AS solo_runs, count(*) FILTER (WHERE exit_code IS NULL) AS interrupted_runs
  FROM r GROUP BY dataset
)
SELECT rr.dataset, batches, failed_batches, solo_runs, coalesce(recovered_files, 0) AS recovered_files,
       coalesce(exhausted_files, 0) AS exhausted_files, interrupted_runs
FROM rr LEFT JOIN pp USING (dataset)

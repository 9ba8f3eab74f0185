WITH r AS (SELECT DISTINCT ON (run_id) * FROM tool_runs),
f AS (SELECT run_id, attempt, exit_code, started_at, unnest(paths) AS path FROM r),
p AS (
  SELECT path, bool_or(exit_code = 0) AS ok,
         count(DISTINCT run_id) FILTER (WHERE attempt >= 1 AND exit_code IS NOT NULL AND exit_code <> 0) AS solo_failures,
         count(DISTINCT run_id) AS runs,
         arg_max(exit_code, (started_at, run_id)) AS last_exit_code
  FROM f GROUP BY path
)
SELECT s.dataset, s.path,
       CASE WHEN coalesce(p.ok, false) THEN 'ok' WHEN coalesce(p.solo_failures, 0) >= 3 THEN 'failed' ELSE 'pending' END AS status,
       coalesce(p.runs, 0) AS runs, CAST(p.last_exit_code AS INTEGER) AS last_exit_code
FROM structure_files s LEFT JOIN p ON p.path = s.path
WHERE ends_with(s.path, '.pdb')

WITH r AS (SELECT DISTINCT ON (run_id) * FROM tool_runs),
f AS (SELECT run_id, attempt, exit_code, unnest(paths) AS path FROM r),
p AS (
  SELECT path, bool_or(exit_code = 0) AS ok,
         count(DISTINCT run_id) FILTER (WHERE attempt >= 1 AND exit_code IS NOT NULL AND exit_code <> 0) AS solo_failures,
         count(DISTINCT run_id) AS runs, bool_or(exit_code IS NULL) AS interrupted
  FROM f GROUP BY path
)
SELECT s.dataset, s.path, coalesce(p.runs, 0) AS runs, coalesce(p.interrupted, false) AS interrupted
FROM structure_files s LEFT JOIN p ON p.path = s.path
WHERE ends_with(s.path, '.pdb') AND NOT coalesce(p.ok, false) AND coalesce(p.solo_failures, 0) < 3

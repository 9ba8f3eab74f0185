WITH r AS (SELECT DISTINCT ON (run_id) * FROM tool_runs),
f AS (SELECT run_id, attempt, exit_code, unnest(paths) AS path FROM r),
p AS (
  SELECT path, bool_or(exit_code = 0) AS ok,
         count(DISTINCT run_id) FILTER (WHERE attempt >= 1 AND exit_code IS NOT NULL AND exit_code <> 0) AS solo_failures
  FROM f GROUP BY path
), s AS (
  SELECT s.dataset, NOT coalesce(p.ok, false) AND coalesce(p.solo_failures, 0) >= 3 AS failed
  FROM structure_files s LEFT JOIN p ON p.path = s.path WHERE ends_with(s.path, '.pdb')
)
SELECT dataset, count(*) FILTER (WHERE failed) AS failed_files,
       'merizo_search_failed ' || CAST(count(*) FILTER (WHERE failed) AS VARCHAR) AS metric_line
FROM s GROUP BY dataset

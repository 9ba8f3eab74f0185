WITH r AS (SELECT DISTINCT ON (run_id) * FROM tool_runs),
c AS (SELECT * FROM r WHERE exit_code IS NULL),
cf AS (SELECT run_id, started_at, unnest(paths) AS path FROM c),
d AS (SELECT run_id AS later_id, started_at AS later_start, unnest(paths) AS path FROM r WHERE exit_code IS NOT NULL),
cov AS (
  SELECT cf.run_id, cf.path,
         bool_or(coalesce(d.later_start > cf.started_at AND d.later_id <> cf.run_id, false)) AS taken
  FROM cf LEFT JOIN d ON d.path = cf.path GROUP BY cf.run_id, cf.path
), agg AS (SELECT run_id, bool_and(taken) AS rerun FROM cov GROUP BY run_id)
SELECT c.run_id, c.dataset, c.host, c.attempt, c.started_at, CAST(len(c.paths) AS BIGINT) AS n_files, coalesce(agg.rerun, true) AS rerun
FROM c LEFT JOIN agg USING (run_id)

WITH r AS (SELECT DISTINCT ON (run_id) * FROM tool_runs),
f AS (SELECT * FROM r WHERE exit_code <> 0 AND finished_at IS NOT NULL),
v AS (SELECT * FROM node_samples WHERE value IS NOT NULL AND NOT isnan(value)),
m AS (
  SELECT instance, ts, max(value) FILTER (WHERE name = 'node_memory_MemAvailable_bytes') AS a,
         max(value) FILTER (WHERE name = 'node_memory_MemTotal_bytes') AS t
  FROM v GROUP BY instance, ts
), g AS (
  SELECT instance, ts, 100.0 * (1.0 - a / t) AS memory, NULL AS load FROM m WHERE a IS NOT NULL AND t IS NOT NULL AND t <> 0
  UNION ALL SELECT instance, ts, NULL, value FROM v WHERE name = 'node_load1'
), p AS (
  SELECT run_id, max(memory) AS max_memory_pct, max(load) AS max_load
  FROM f JOIN g ON g.instance = f.host || ':9100' AND g.ts BETWEEN f.started_at - INTERVAL 15 SECONDS AND f.finished_at GROUP BY run_id
), o AS (
  SELECT f.run_id, count(*) AS n
  FROM f JOIN r ON r.host = f.host AND r.run_id <> f.run_id AND least(r.finished_at, f.finished_at) > greatest(r.started_at, f.started_at)
  WHERE r.finished_at IS NOT NULL GROUP BY f.run_id
), ok AS (SELECT unnest(paths) AS path, started_at FROM r WHERE exit_code = 0),
w AS (SELECT run_id, started_at, unnest(paths) AS path FROM f),
c AS (SELECT run_id, count(DISTINCT w.path) AS n FROM w JOIN ok ON ok.path = w.path AND ok.started_at > w.started_at GROUP BY run_id)
SELECT f.run_id, dataset, host, attempt, exit_code, CAST(len(paths) AS BIGINT) AS n_files, max_memory_pct, max_load,
       coalesce(o.n, 0) AS other_runs, coalesce(c.n, 0) AS recovered_files
FROM f LEFT JOIN p USING (run_id) LEFT JOIN o USING (run_id) LEFT JOIN c USING (run_id)

WITH v AS (
  SELECT * FROM node_samples
  WHERE name IN ('node_memory_MemAvailable_bytes', 'node_memory_MemTotal_bytes') AND value IS NOT NULL AND NOT isnan(value)
), p AS (
  SELECT instance, ts, max(value) FILTER (WHERE name = 'node_memory_MemAvailable_bytes') AS a,
         max(value) FILTER (WHERE name = 'node_memory_MemTotal_bytes') AS t
  FROM v GROUP BY instance, ts
)
SELECT instance, ts, CASE WHEN t <> 0 THEN 100.0 * (1.0 - a / t) END AS used_pct FROM p WHERE a IS NOT NULL AND t IS NOT NULL

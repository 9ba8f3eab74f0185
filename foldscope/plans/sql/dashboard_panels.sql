WITH v AS (
  SELECT DISTINCT ON (instance, name, cpu, mode, device, mountpoint, fstype, ts) instance, name, cpu, mode, device, mountpoint, fstype, epoch_us(ts) AS t_us, value
  FROM node_samples
  WHERE (name IN ('merizo_search_failed', 'node_network_receive_bytes_total', 'node_network_transmit_bytes_total')
         OR (name = 'node_cpu_seconds_total' AND mode = 'idle'))
    AND value IS NOT NULL AND NOT isnan(value)
), l AS (
  SELECT *, lag(t_us) OVER w AS prev_t, lag(value) OVER w AS prev_v
  FROM v WINDOW w AS (PARTITION BY instance, name, cpu, mode, device, mountpoint, fstype ORDER BY t_us)
), e AS (
  SELECT *, CASE WHEN prev_v IS NULL THEN NULL WHEN value >= prev_v THEN value - prev_v ELSE value END AS inc,
         unnest(generate_series(CAST(ceil(t_us / 60000000.0) AS BIGINT) * 60000000, CAST(floor((t_us + 300000000 - 1) / 60000000.0) AS BIGINT) * 60000000, 60000000)) AS w_end
  FROM l
), g AS (
  SELECT instance, name, cpu, mode, device, mountpoint, fstype, w_end, count(*) AS n, min(t_us) AS first_us, max(t_us) AS last_us,
         sum(inc) FILTER (WHERE prev_t > w_end - 300000000) AS increase
  FROM e GROUP BY ALL
), rates AS (
  SELECT instance, name, cpu, mode, device, mountpoint, fstype, make_timestamp(w_end) AS window_end,
         coalesce(increase, 0.0) / ((last_us - first_us) / 1e6) AS rate
  FROM g WHERE n >= 2
), mem AS (
  SELECT instance, ts, max(value) FILTER (WHERE name = 'node_memory_MemAvailable_bytes') AS a,
         max(value) FILTER (WHERE name = 'node_memory_MemTotal_bytes') AS t
  FROM node_samples
  WHERE name IN ('node_memory_MemAvailable_bytes', 'node_memory_MemTotal_bytes') AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY instance, ts
), disk AS (
  SELECT instance, ts, cpu, mode, device, mountpoint, fstype,
         max(value) FILTER (WHERE name = 'node_filesystem_avail_bytes') AS a,
         max(value) FILTER (WHERE name = 'node_filesystem_size_bytes') AS s
  FROM node_samples
  WHERE name IN ('node_filesystem_avail_bytes', 'node_filesystem_size_bytes') AND value IS NOT NULL AND NOT isnan(value)
    AND NOT coalesce(fstype = 'tmpfs', false) AND NOT coalesce(mountpoint = '/boot', false)
  GROUP BY ALL
), net AS (
  SELECT instance, device, window_end,
         sum(rate) FILTER (WHERE name = 'node_network_receive_bytes_total') AS rx,
         sum(rate) FILTER (WHERE name = 'node_network_transmit_bytes_total') AS tx
  FROM rates WHERE name IN ('node_network_receive_bytes_total', 'node_network_transmit_bytes_total') GROUP BY ALL
)
SELECT 'failures' AS panel, CAST(NULL AS VARCHAR) AS instance, CAST(NULL AS VARCHAR) AS series, window_end AS at, sum(rate) AS value
FROM rates WHERE name = 'merizo_search_failed' GROUP BY window_end
UNION ALL
SELECT 'cpu', instance, NULL, window_end, 100.0 - 100.0 * avg(rate)
FROM rates WHERE name = 'node_cpu_seconds_total' AND mode = 'idle' GROUP BY instance, window_end
UNION ALL
SELECT 'memory', instance, NULL, ts, CASE WHEN t <> 0 THEN 100.0 * (1.0 - a / t) END FROM mem WHERE a IS NOT NULL AND t IS NOT NULL
UNION ALL
SELECT 'disk', instance, mountpoint, ts, CASE WHEN s <> 0 THEN 100.0 * (1.0 - a / s) END FROM disk WHERE a IS NOT NULL AND s IS NOT NULL
UNION ALL
SELECT 'network', instance, NULL, window_end, sum(rx + tx) FROM net WHERE rx IS NOT NULL AND tx IS NOT NULL GROUP BY instance, window_end

WITH v AS (
  SELECT * FROM node_samples
  WHERE name IN ('node_filesystem_avail_bytes', 'node_filesystem_size_bytes') AND value IS NOT NULL AND NOT isnan(value)
    AND NOT coalesce(fstype = 'tmpfs', false) AND NOT coalesce(mountpoint = '/boot', false)
), p AS (
  SELECT instance, ts, cpu, mode, device, mountpoint, fstype,
         max(value) FILTER (WHERE name = 'node_filesystem_avail_bytes') AS a,
         max(value) FILTER (WHERE name = 'node_filesystem_size_bytes') AS s
  FROM v GROUP BY ALL
)
SELECT instance, device, mountpoint, fstype, ts, CASE WHEN s <> 0 THEN 100.0 * (1.0 - a / s) END AS used_pct
FROM p WHERE a IS NOT NULL AND s IS NOT NULL

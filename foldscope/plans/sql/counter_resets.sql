WITH v AS (
  SELECT DISTINCT ON (instance, name, cpu, mode, device, mountpoint, fstype, ts) instance, name, cpu, mode, device, mountpoint, fstype, ts, value
  FROM node_samples WHERE ends_with(name, '_total') AND value IS NOT NULL AND NOT isnan(value)
), l AS (
  SELECT *, lag(value) OVER (PARTITION BY instance, name, cpu, mode, device, mountpoint, fstype ORDER BY ts) AS before FROM v
)
SELECT instance, name, cpu, mode, device, mountpoint, fstype, ts, before, value AS after FROM l WHERE value < before

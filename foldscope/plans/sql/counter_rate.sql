WITH v AS (
  SELECT DISTINCT ON (instance, name, cpu, mode, device, mountpoint, fstype, ts) instance, name, cpu, mode, device, mountpoint, fstype, epoch_us(ts) AS t_us, value
  FROM node_samples WHERE ends_with(name, '_total') AND value IS NOT NULL AND NOT isnan(value)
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
)
SELECT instance, name, cpu, mode, device, mountpoint, fstype, make_timestamp(w_end) AS window_end,
       coalesce(increase, 0.0) / ((last_us - first_us) / 1e6) AS rate
FROM g WHERE n >= 2

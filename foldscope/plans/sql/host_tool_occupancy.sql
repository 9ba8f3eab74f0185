WITH r AS (SELECT DISTINCT ON (run_id) * FROM tool_runs WHERE finished_at IS NOT NULL AND finished_at > started_at),
h AS (
  SELECT host, started_at, finished_at, unnest(generate_series(date_trunc('hour', started_at), date_trunc('hour', finished_at), INTERVAL 1 HOUR)) AS hour
  FROM r
), o AS (
  SELECT host, hour,
         (epoch_us(least(finished_at, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(started_at, hour))) / 1e6 AS busy
  FROM h
)
SELECT host, hour, sum(busy) AS busy_seconds, sum(busy) / 3600.0 AS mean_concurrency FROM o WHERE busy > 0 GROUP BY ALL

WITH t AS (SELECT DISTINCT instance, ts FROM node_samples WHERE value IS NOT NULL AND NOT isnan(value)),
l AS (SELECT instance, ts, lag(ts) OVER (PARTITION BY instance ORDER BY ts) AS prev FROM t)
SELECT instance, prev AS gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(prev)) / 1e6 AS seconds
FROM l WHERE epoch_us(ts) - epoch_us(prev) > 60000000

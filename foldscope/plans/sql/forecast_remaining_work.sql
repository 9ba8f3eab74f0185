WITH f AS (
  SELECT dataset, path, left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4) AS id, content FROM structure_files WHERE ends_with(path, '.pdb')
), l AS (
  SELECT dataset, path, id, regexp_replace(unnest(string_split(content, chr(10))), '\r$', '') AS line FROM f
), ca AS (
  SELECT dataset, path, id, CAST(trim(substr(line, 23, 4)) AS INTEGER) AS residue,
         CASE WHEN length(line) >= 66 AND regexp_full_match(trim(substr(line, 61, 6)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(substr(line, 61, 6)) AS DOUBLE) END AS conf
  FROM l WHERE starts_with(line, 'ATOM') AND substr(line, 13, 4) = ' CA ' AND regexp_full_match(trim(substr(line, 23, 4)), '-?[0-9]+')
), w AS (
  SELECT dataset, path, (SELECT count(*) FROM ca WHERE ca.path = f.path) AS n FROM f
), r AS (SELECT DISTINCT ON (run_id) * FROM tool_runs), p AS (
  SELECT (SELECT coalesce(sum(n), 0) FROM w WHERE list_contains(r.paths, w.path)) AS x, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS y
  FROM r WHERE exit_code = 0 AND finished_at IS NOT NULL
), line AS (SELECT regr_intercept(y, x) AS a, regr_slope(y, x) AS b, count(DISTINCT x) AS points FROM p), s AS (
  SELECT w.*, NOT EXISTS (SELECT 1 FROM r WHERE exit_code = 0 AND list_contains(r.paths, w.path))
         AND (SELECT count(*) FROM r WHERE exit_code <> 0 AND attempt >= 1 AND list_contains(r.paths, w.path)) < 3 AS pending
  FROM w
), t AS (
  SELECT dataset, count(*) FILTER (pending) AS n_left, CAST(coalesce(sum(n) FILTER (pending), 0) AS BIGINT) AS residues_left FROM s GROUP BY dataset
)
SELECT t.*, CASE WHEN n_left = 0 THEN 0 WHEN points > 1 THEN a * ceil(n_left / 8) + b * residues_left END AS expected_seconds FROM t, line

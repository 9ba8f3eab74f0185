WITH h AS (SELECT DISTINCT ON (batch_id, row_no) * FROM search_hits),
s AS (
  SELECT DISTINCT dataset, split_part(query, '_merizo_', 1) AS id, json_extract_string(metadata, '$.cath') AS cath
  FROM h WHERE json_valid(metadata) AND json_type(metadata) = 'OBJECT' AND json_type(metadata, '$.cath') = 'VARCHAR'
), n AS (SELECT dataset, count(DISTINCT id) AS n FROM s GROUP BY dataset),
c AS (SELECT dataset, cath, count(*) AS x FROM s GROUP BY dataset, cath),
r AS (
  SELECT dataset, cath, x, n, (SELECT sum(n) FROM n) AS m, sum(x) OVER (PARTITION BY cath) AS k FROM c JOIN n USING (dataset)
), t AS (SELECT *, unnest(generate_series(x, least(n, CAST(k AS BIGINT)))) AS i FROM r),
p AS (
  SELECT dataset, cath, x, n, m, k, sum(CASE WHEN n - i <= m - k THEN exp(
    lgamma(k + 1) - lgamma(i + 1) - lgamma(k - i + 1) + lgamma(m - k + 1) - lgamma(n - i + 1) - lgamma(m - k - n + i + 1)
    - lgamma(m + 1) + lgamma(n + 1) + lgamma(m - n + 1)) ELSE 0 END) AS p
  FROM t GROUP BY ALL
), q AS (
  SELECT *, round(p, 12) AS rp, count(*) OVER (PARTITION BY dataset) AS tested, count(*) OVER (PARTITION BY dataset ORDER BY round(p, 12)) AS rank FROM p
)
SELECT dataset, cath, x AS n_structures, x / n AS share, CASE WHEN m > n THEN (k - x) / (m - n) END AS share_elsewhere, p AS p_value,
       min(p * tested / rank) OVER (PARTITION BY dataset ORDER BY rp DESC) AS q_value
FROM q

WITH o AS (SELECT DISTINCT ON (key) dataset, key, size_bytes FROM output_objects),
r AS (
  SELECT dataset, size_bytes, CASE WHEN starts_with(key, 's3a://' || dataset || '-results/') THEN substr(key, length('s3a://' || dataset || '-results/') + 1) ELSE key END AS rest FROM o
)
SELECT dataset,
       count(*) FILTER (WHERE ends_with(rest, '_segment.tsv')) AS n_segment,
       count(*) FILTER (WHERE ends_with(rest, '_search.tsv')) AS n_search,
       count(*) FILTER (WHERE ends_with(rest, '.parsed')) AS n_parsed,
       count(*) FILTER (WHERE NOT (ends_with(rest, '_segment.tsv') OR ends_with(rest, '_search.tsv') OR ends_with(rest, '.parsed'))) AS n_other,
       CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM r GROUP BY dataset

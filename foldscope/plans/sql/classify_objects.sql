WITH o AS (SELECT DISTINCT ON (key) dataset, key FROM output_objects),
r AS (
  SELECT dataset, key,
         CASE WHEN starts_with(key, 's3a://' || dataset || '-results/') THEN substr(key, length('s3a://' || dataset || '-results/') + 1) ELSE key END AS rest
  FROM o
)
SELECT dataset, key,
       CASE WHEN ends_with(rest, '_segment.tsv') THEN 'segment' WHEN ends_with(rest, '_search.tsv') THEN 'search'
            WHEN ends_with(rest, '.parsed') THEN 'parsed' ELSE 'other' END AS kind,
       CASE WHEN ends_with(rest, '_segment.tsv') THEN left(rest, length(rest) - 12)
            WHEN ends_with(rest, '_search.tsv') THEN left(rest, length(rest) - 11)
            WHEN ends_with(rest, '.parsed') THEN left(rest, length(rest) - 7) END AS id
FROM r

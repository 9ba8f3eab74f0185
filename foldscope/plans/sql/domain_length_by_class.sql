WITH h AS (SELECT DISTINCT ON (batch_id, row_no) * FROM search_hits),
c AS (
  SELECT dataset, json_extract_string(metadata, '$.cath') AS cath, string_split(chopping, '_') AS parts
  FROM h
  WHERE json_valid(metadata) AND json_type(metadata) = 'OBJECT' AND json_type(metadata, '$.cath') = 'VARCHAR'
    AND regexp_full_match(chopping, '[0-9]+-[0-9]+(_[0-9]+-[0-9]+)*')
), l AS (
  SELECT dataset, cath,
         list_sum(list_transform(parts, lambda r: CAST(split_part(r, '-', 2) AS BIGINT) - CAST(split_part(r, '-', 1) AS BIGINT) + 1)) AS length
  FROM c
)
SELECT dataset, cath, count(*) AS n_domains, avg(length) AS mean_length, CAST(min(length) AS BIGINT) AS min_length, CAST(max(length) AS BIGINT) AS max_length,
       count(*) FILTER (WHERE length < 40) AS n_short
FROM l GROUP BY dataset, cath

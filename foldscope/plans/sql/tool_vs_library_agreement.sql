WITH d AS (
  SELECT DISTINCT ON (query) query, CAST(embedding AS DOUBLE[]) AS v FROM domain_embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 128 AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), l AS (
  SELECT target, metadata, CAST(embedding AS DOUBLE[]) AS v FROM fold_library
  WHERE embedding IS NOT NULL AND len(embedding) = 128 AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), s AS (
  SELECT d.query, l.target, l.metadata, list_cosine_similarity(d.v, l.v) AS score FROM d, l
), best AS (
  SELECT query, json_extract_string(metadata, '$.cath') AS lib_class FROM (
    SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, target) AS rank FROM s) WHERE rank = 1
    AND json_valid(metadata) AND json_type(metadata) = 'OBJECT' AND json_type(metadata, '$.cath') = 'VARCHAR'
), h AS (SELECT DISTINCT ON (batch_id, row_no) * FROM search_hits),
tool AS (
  SELECT dataset, query, min(json_extract_string(metadata, '$.cath')) AS tool_class
  FROM h WHERE emb_rank = '1' AND json_valid(metadata) AND json_type(metadata) = 'OBJECT' AND json_type(metadata, '$.cath') = 'VARCHAR'
  GROUP BY dataset, query HAVING count(DISTINCT json_extract_string(metadata, '$.cath')) = 1
)
SELECT dataset, count(*) AS n_domains, count(*) FILTER (WHERE tool_class = lib_class) AS n_same,
       count(*) FILTER (WHERE tool_class = lib_class) / count(*) AS agreement
FROM tool JOIN best USING (query) GROUP BY dataset

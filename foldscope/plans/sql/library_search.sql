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
), r AS (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, target) AS rank FROM s
)
SELECT query, CAST(rank AS INTEGER) AS rank, target, score,
       CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' AND json_type(metadata, '$.cath') = 'VARCHAR'
            THEN json_extract_string(metadata, '$.cath') END AS cath
FROM r WHERE rank <= 1

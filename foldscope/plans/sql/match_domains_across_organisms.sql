WITH s AS (
  SELECT DISTINCT ON (dataset, filename) dataset, filename, trim(result) AS r FROM segment_rows ORDER BY dataset, filename, batch_id, row_no
), v AS (
  SELECT * FROM s WHERE coalesce(r, '') <> '' AND regexp_full_match(r, '[0-9]+-[0-9]+(_[0-9]+-[0-9]+)*(,[0-9]+-[0-9]+(_[0-9]+-[0-9]+)*)*')
), doms AS (
  SELECT dataset, filename, unnest(string_split(r, ',')) AS dom, generate_subscripts(string_split(r, ','), 1) AS k FROM v
), g AS (
  SELECT dataset, filename || '_merizo_' || k AS query,
         array_to_string(list_transform(string_split(dom, '_'), lambda x: CAST(split_part(x, '-', 1) AS INTEGER) || '-' || CAST(split_part(x, '-', 2) AS INTEGER)), '_') AS ranges
  FROM doms
), h AS (
  SELECT DISTINCT ON (dataset, query) * FROM search_hits
  ORDER BY dataset, query, CASE WHEN regexp_full_match(trim(emb_rank), '-?[0-9]+') THEN CAST(trim(emb_rank) AS HUGEINT) END NULLS LAST, batch_id, row_no
), cat AS (SELECT dataset, query FROM g FULL JOIN h USING (dataset, query)), vec AS (
  SELECT DISTINCT ON (query) query, CAST(embedding AS DOUBLE[]) AS v FROM domain_embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 128 AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), x AS (SELECT * FROM cat JOIN vec USING (query)), p AS (
  SELECT a.dataset AS dataset_a, a.query AS query_a, b.dataset AS dataset_b, b.query AS query_b, list_cosine_similarity(a.v, b.v) AS score
  FROM x a JOIN x b ON a.dataset < b.dataset
)
SELECT * FROM p
QUALIFY row_number() OVER (PARTITION BY dataset_a, query_a, dataset_b ORDER BY score DESC, query_b) = 1
    AND row_number() OVER (PARTITION BY dataset_b, query_b, dataset_a ORDER BY score DESC, query_a) = 1

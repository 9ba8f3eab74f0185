WITH f AS (
  SELECT dataset, left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4) AS id, content
  FROM structure_files WHERE ends_with(path, '.pdb')
), l AS (
  SELECT dataset, id, regexp_replace(unnest(string_split(content, chr(10))), '\r$', '') AS line FROM f
), a AS (
  SELECT dataset, id, CAST(trim(substr(line, 23, 4)) AS INTEGER) AS residue,
         CASE WHEN length(line) >= 66 AND regexp_full_match(trim(substr(line, 61, 6)), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(trim(substr(line, 61, 6)) AS DECIMAL(38,12)) END AS conf
  FROM l WHERE starts_with(line, 'ATOM') AND substr(line, 13, 4) = ' CA ' AND regexp_full_match(trim(substr(line, 23, 4)), '-?[0-9]+')
), s AS (
  SELECT DISTINCT ON (dataset, filename) dataset, filename, trim(result) AS r FROM segment_rows ORDER BY dataset, filename, batch_id, row_no
), v AS (
  SELECT * FROM s WHERE coalesce(r, '') <> '' AND regexp_full_match(r, '[0-9]+-[0-9]+(_[0-9]+-[0-9]+)*(,[0-9]+-[0-9]+(_[0-9]+-[0-9]+)*)*')
), d AS (
  SELECT dataset, filename, unnest(string_split(r, ',')) AS dom, generate_subscripts(string_split(r, ','), 1) AS k FROM v
), g AS (
  SELECT dataset, filename, filename || '_merizo_' || k AS query, unnest(string_split(dom, '_')) AS rng,
         generate_subscripts(string_split(dom, '_'), 1) AS j FROM d
), res AS (
  SELECT DISTINCT dataset, filename, query,
         unnest(generate_series(CAST(split_part(rng, '-', 1) AS INTEGER), CAST(split_part(rng, '-', 2) AS INTEGER))) AS residue
  FROM g
), dom AS (
  SELECT DISTINCT dataset, filename, query FROM g WHERE EXISTS (SELECT 1 FROM f WHERE f.dataset = g.dataset AND f.id = g.filename)
), m AS (
  SELECT res.dataset, res.query, count(a.conf) AS n, sum(a.conf) AS total
  FROM res JOIN a ON a.dataset = res.dataset AND a.id = res.filename AND a.residue = res.residue GROUP BY ALL
), dc AS (
  SELECT dom.dataset, dom.filename, dom.query, CASE WHEN m.n > 0 THEN CAST(m.total AS DOUBLE) / m.n END AS dom_plddt
  FROM dom LEFT JOIN m ON m.dataset = dom.dataset AND m.query = dom.query
), ev AS (
  SELECT DISTINCT ON (query) query, CAST(embedding AS DOUBLE[]) AS ve FROM domain_embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 128 AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), lib AS (
  SELECT target, metadata, CAST(embedding AS DOUBLE[]) AS vl FROM fold_library
  WHERE embedding IS NOT NULL AND len(embedding) = 128 AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), sc AS (
  SELECT ev.query, lib.target, lib.metadata, list_cosine_similarity(ev.ve, lib.vl) AS score FROM ev, lib
), best AS (
  SELECT query, target, metadata, score FROM (
    SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, target) AS rank FROM sc) WHERE rank = 1
), chop AS (
  SELECT dataset, query, string_agg(rng, '_' ORDER BY j) AS chopping FROM g GROUP BY dataset, query
)
SELECT chop.dataset, chop.query, chop.chopping, dc.dom_plddt, best.target, best.score AS cos_sim, best.metadata
FROM chop JOIN best ON best.query = chop.query
LEFT JOIN dc ON dc.dataset = chop.dataset AND dc.query = chop.query

WITH f AS (
  SELECT dataset, left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4) AS id, content
  FROM structure_files WHERE ends_with(path, '.pdb')
), l AS (
  SELECT dataset, id, regexp_replace(unnest(string_split(content, chr(10))), '\r$', '') AS line FROM f
), t AS (
  SELECT dataset, id, trim(substr(line, 23, 4)) AS residue, trim(substr(line, 31, 8)) AS x, trim(substr(line, 39, 8)) AS y, trim(substr(line, 47, 8)) AS z
  FROM l WHERE starts_with(line, 'ATOM') AND substr(line, 13, 4) = ' CA '
), a AS (
  SELECT dataset, id, row_number() OVER () AS a, CAST(residue AS INTEGER) AS residue, CAST(x AS DECIMAL(15,6)) AS x, CAST(y AS DECIMAL(15,6)) AS y, CAST(z AS DECIMAL(15,6)) AS z
  FROM t WHERE regexp_full_match(residue, '-?[0-9]+') AND regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(y, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(z, '[+-]?[0-9]+(\.[0-9]+)?')
), s AS (
  SELECT DISTINCT ON (dataset, filename) dataset, filename, trim(result) AS r FROM segment_rows ORDER BY dataset, filename, batch_id, row_no
), v AS (
  SELECT * FROM s WHERE coalesce(r, '') <> '' AND regexp_full_match(r, '[0-9]+-[0-9]+(_[0-9]+-[0-9]+)*(,[0-9]+-[0-9]+(_[0-9]+-[0-9]+)*)*')
), d AS (
  SELECT dataset, filename, unnest(string_split(r, ',')) AS dom, generate_subscripts(string_split(r, ','), 1) AS k FROM v
), g AS (
  SELECT dataset, filename AS id, filename || '_merizo_' || k AS query, unnest(string_split(dom, '_')) AS rng FROM d
), dom AS (SELECT DISTINCT dataset, id, query FROM g WHERE EXISTS (SELECT 1 FROM f WHERE f.dataset = g.dataset AND f.id = g.id)),
i AS (
  SELECT DISTINCT g.dataset, g.id, query, a FROM g JOIN a ON a.dataset = g.dataset AND a.id = g.id
    AND residue BETWEEN CAST(split_part(rng, '-', 1) AS INTEGER) AND CAST(split_part(rng, '-', 2) AS INTEGER)
), c AS (
  SELECT p.dataset, p.id, p.a, q.a AS b FROM a p JOIN a q ON p.dataset = q.dataset AND p.id = q.id AND p.a < q.a
  WHERE abs(p.residue - q.residue) > 3 AND abs(p.x - q.x) < 8 AND abs(p.y - q.y) < 8 AND abs(p.z - q.z) < 8
    AND CAST((p.x - q.x) AS DECIMAL(9,6)) * CAST((p.x - q.x) AS DECIMAL(9,6)) + CAST((p.y - q.y) AS DECIMAL(9,6)) * CAST((p.y - q.y) AS DECIMAL(9,6))
      + CAST((p.z - q.z) AS DECIMAL(9,6)) * CAST((p.z - q.z) AS DECIMAL(9,6)) < 64
), n AS (
  SELECT query, dataset, count(*) AS n_residues FROM i GROUP BY ALL
), e AS (
  SELECT i.dataset, i.query, c.a, c.b, count(*) AS ends FROM i JOIN c ON c.dataset = i.dataset AND c.id = i.id AND (i.a = c.a OR i.a = c.b) GROUP BY ALL
), m AS (
  SELECT dataset, query, count(*) FILTER (WHERE ends = 2) AS inside, count(*) FILTER (WHERE ends = 1) AS outside FROM e GROUP BY ALL
)
SELECT dom.dataset, dom.query, coalesce(n_residues, 0) AS n_residues, coalesce(inside, 0) AS inner_contacts, coalesce(outside, 0) AS outer_contacts,
       CASE WHEN inside + outside > 0 THEN inside / (inside + outside) END AS inner_share
FROM dom LEFT JOIN n USING (dataset, query) LEFT JOIN m USING (dataset, query)

WITH c AS (SELECT dataset, path, content FROM structure_files WHERE ends_with(path, '.pdb') AND content <> ''),
g AS (SELECT dataset, content, min(path) AS same_as, count(*) AS copies FROM c GROUP BY dataset, content HAVING count(*) > 1)
SELECT c.dataset, c.path, g.same_as FROM c JOIN g ON c.dataset = g.dataset AND c.content = g.content WHERE c.path <> g.same_as

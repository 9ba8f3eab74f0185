WITH h AS (SELECT DISTINCT ON (batch_id, row_no) * FROM search_hits),
q AS (
  SELECT dataset, batch_id, row_no, split_part(query, '_merizo_', 1) AS id,
         list_transform([query, chopping, conf, dom_plddt, emb_rank, target, cos_sim, q_len, t_len, len_ratio, metadata],
                        lambda x: CASE WHEN regexp_matches(coalesce(x, ''), '[\t"\r\n]') THEN '"' || replace(x, '"', '""') || '"' ELSE coalesce(x, '') END) AS cells
  FROM h
)
SELECT dataset, id || '_search.tsv' AS key,
       'query' || chr(9) || 'chopping' || chr(9) || 'conf' || chr(9) || 'dom_plddt' || chr(9) || 'emb_rank' || chr(9) || 'target' || chr(9)
       || 'cos_sim' || chr(9) || 'q_len' || chr(9) || 't_len' || chr(9) || 'len_ratio' || chr(9) || 'metadata' || chr(10)
       || string_agg(array_to_string(cells, chr(9)), chr(10) ORDER BY batch_id, row_no) || chr(10) AS content
FROM q GROUP BY dataset, id

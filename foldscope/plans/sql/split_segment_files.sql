WITH s AS (SELECT DISTINCT ON (batch_id, row_no) * FROM segment_rows),
q AS (
  SELECT dataset, batch_id, row_no, filename,
         list_transform([filename, nres, nres_dom, nres_ndr, ndom, piou, runtime, result],
                        lambda x: CASE WHEN regexp_matches(coalesce(x, ''), '[\t"\r\n]') THEN '"' || replace(x, '"', '""') || '"' ELSE coalesce(x, '') END) AS cells
  FROM s
)
SELECT dataset, filename || '_segment.tsv' AS key,
       'filename' || chr(9) || 'nres' || chr(9) || 'nres_dom' || chr(9) || 'nres_ndr' || chr(9) || 'ndom' || chr(9) || 'piou' || chr(9)
       || 'runtime' || chr(9) || 'result' || chr(10)
       || string_agg(array_to_string(cells, chr(9)), chr(10) ORDER BY batch_id, row_no) || chr(10) AS content
FROM q GROUP BY dataset, filename

SELECT 'search_hits' AS table_name, batch_id, row_no, count(*) AS copies FROM search_hits GROUP BY batch_id, row_no HAVING count(*) > 1
UNION ALL
SELECT 'segment_rows', batch_id, row_no, count(*) FROM segment_rows GROUP BY batch_id, row_no HAVING count(*) > 1

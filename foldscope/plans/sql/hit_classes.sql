SELECT DISTINCT ON (batch_id, row_no) batch_id, row_no, dataset, query, json_extract_string(metadata, '$.cath') AS cath
FROM search_hits
WHERE json_valid(metadata) AND json_type(metadata) = 'OBJECT' AND json_type(metadata, '$.cath') = 'VARCHAR'

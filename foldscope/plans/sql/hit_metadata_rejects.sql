WITH h AS (SELECT DISTINCT ON (batch_id, row_no) * FROM search_hits)
SELECT batch_id, row_no, dataset, query, metadata,
       CASE WHEN metadata IS NULL OR NOT json_valid(metadata) OR json_type(metadata) <> 'OBJECT' THEN 'not_json'
            WHEN json_type(metadata, '$.cath') IS NULL THEN 'no_cath'
            ELSE 'bad_cath' END AS reason
FROM h
WHERE NOT coalesce(json_valid(metadata) AND json_type(metadata) = 'OBJECT' AND json_type(metadata, '$.cath') = 'VARCHAR', false)

SELECT DISTINCT ON (batch_id, row_no) batch_id, row_no, dataset, query, split_part(query, '_merizo_', 1) AS id
FROM search_hits

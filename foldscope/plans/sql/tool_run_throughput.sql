WITH r AS (SELECT DISTINCT ON (run_id) * FROM tool_runs WHERE finished_at IS NOT NULL)
SELECT host, date_trunc('hour', finished_at) AS hour, count(*) AS runs,
       count(*) FILTER (WHERE exit_code = 0) AS ok_runs,
       count(*) FILTER (WHERE exit_code IS NOT NULL AND exit_code <> 0) AS failed_runs,
       CAST(coalesce(sum(len(paths)) FILTER (WHERE exit_code = 0), 0) AS BIGINT) AS ok_files
FROM r GROUP BY ALL

SELECT run_id, table_name, run_id IN (FROM accepted_runs) AS is_accepted, count(record_key) AS read_count,
    count(*) FILTER (is_insert) AS inserted_count, count(*) FILTER (survives) AS surviving_count
FROM verify_deliveries JOIN source_columns USING (file_path) LEFT JOIN record_outcomes USING (run_id, table_name)
WHERE place = 1
GROUP BY run_id, table_name

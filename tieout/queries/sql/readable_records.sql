-- The data records that parse, with their table and key, and whether their whole run is accepted.
SELECT run_id, record_no, table_name, fields[1] AS record_key, fields, 'INGEST-' || run_id AS _batch_id,
    run_id IN (FROM accepted_runs) AS is_accepted
FROM delivered_records
ANTI JOIN parse_rejects USING (run_id, file_path, record_no)
JOIN source_columns USING (file_path)
WHERE record_no > 0 AND place = 1

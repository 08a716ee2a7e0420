WITH layouts AS (
    SELECT file_path, list(column_name ORDER BY place) AS header FROM source_columns
    WHERE file_path IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT run_id, any_value(record_text) FILTER (
        file_path = '_manifest.json' AND record_no = 0 AND try(json_type(record_text)) = 'OBJECT') AS manifest
    FROM delivery_records GROUP BY run_id
), files AS (
    SELECT run_id, file_path, count(*) FILTER (record_no > 0) AS record_count,
        any_value(fields) FILTER (record_no = 0) AS found
    FROM delivered_records GROUP BY ALL
), promised AS (
    SELECT *, manifest -> ('$.row_counts."' || file_path[:-5] || '"') AS stated FROM runs JOIN layouts ON true
)
SELECT run_id, file_path, record_count,
    if(json_type(stated) IN ('UBIGINT', 'BIGINT'), try_cast(stated AS BIGINT), NULL) AS expected_count,
    CASE WHEN manifest IS NULL THEN 'NO_MANIFEST' WHEN record_count IS NULL THEN 'NO_FILE'
        WHEN found IS DISTINCT FROM header THEN 'BAD_HEADER' WHEN expected_count IS NULL THEN 'NO_COUNT'
        WHEN expected_count <> record_count THEN 'COUNT_MISMATCH' ELSE 'OK' END AS finding
FROM promised LEFT JOIN files USING (run_id, file_path)

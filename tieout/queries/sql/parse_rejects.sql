WITH cells AS (
    SELECT run_id, file_path, record_no, column_name, place, data_type, fields[place] AS raw_value,
        len(fields) IS NOT DISTINCT FROM count(*) OVER (PARTITION BY run_id, file_path, record_no) AS is_complete,
        regexp_full_match(raw_value, '\d{4}-\d\d-\d\d(?s).*')
            AND try_cast(raw_value[:10] AS DATE) >= DATE '0001-01-01' AS has_date
    FROM delivered_records JOIN source_columns USING (file_path) WHERE record_no > 0
)
SELECT run_id, file_path, record_no, column_name, raw_value, CASE
    WHEN raw_value IS NULL THEN if(place = 1, 'MISSING_KEY', NULL)
    WHEN data_type = 'BIGINT'
        THEN if(regexp_full_match(raw_value, '[+-]?\d+') AND try_cast(raw_value AS BIGINT) IS NOT NULL, NULL, 'INTEGER')
    WHEN data_type = 'BOOLEAN' THEN if(lower(raw_value) IN ('true', 'false'), NULL, 'BOOLEAN')
    WHEN data_type = 'DATE' THEN if(has_date AND len(raw_value) = 10, NULL, 'DATE')
    WHEN data_type LIKE 'TIMESTAMP%' THEN if(
        has_date AND regexp_full_match(
            raw_value[11:], '[T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'),
        NULL, 'TIMESTAMP')
    WHEN data_type LIKE 'DECIMAL%'
        THEN if(regexp_full_match(raw_value, '[+-]?(0*\d{1,10}(\.\d*)?|\.\d+)')
            AND try_cast(raw_value AS DECIMAL(18, 8)) IS NOT NULL, NULL, 'DECIMAL')
END AS reason
FROM cells WHERE is_complete AND reason IS NOT NULL
UNION ALL
SELECT run_id, file_path, record_no, NULL, NULL, 'FIELD_COUNT' FROM cells WHERE NOT is_complete AND place = 1

WITH cells AS (
    SELECT file_path, record_key, place, data_type, fields ->> column_name AS value
    FROM source_columns JOIN source_rows USING (table_name) WHERE file_path IS NOT NULL
)
SELECT file_path, record_key, string_agg(CASE
    WHEN value IS NULL THEN ''
    WHEN data_type LIKE 'TIMESTAMP%'
        THEN strftime(value::TIMESTAMPTZ, '%Y-%m-%dT%H:%M:%S')
            || if(contains(value, '.'), strftime(value::TIMESTAMPTZ, '.%f'), '') || 'Z'
    WHEN data_type LIKE 'DECIMAL%' THEN value::DECIMAL(18,8)::VARCHAR
    WHEN regexp_matches(value, '[,"\r\n]') THEN '"' || replace(value, '"', '""') || '"'
    ELSE value
END, ',' ORDER BY place) AS record_text
FROM cells GROUP BY file_path, record_key

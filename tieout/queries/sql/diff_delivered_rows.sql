WITH latest AS (
    FROM readable_records WHERE is_accepted
    QUALIFY row_number() OVER (PARTITION BY table_name, record_key ORDER BY run_id DESC, record_no DESC) = 1
), cells AS (
    SELECT table_name, record_key, run_id, column_name, place, data_type, s.fields IS NULL AS is_missing,
        l.fields[place] AS sent, nullif(s.fields ->> column_name, '') AS held
    FROM latest l JOIN source_columns USING (table_name) LEFT JOIN source_rows s USING (table_name, record_key)
    WHERE file_path IS NOT NULL
)
SELECT table_name, record_key, run_id, if(is_missing, 'MISSING', 'CHANGED') AS difference,
    string_agg(column_name, ',' ORDER BY place) FILTER (NOT is_missing) AS changed_columns
FROM cells
WHERE CASE
    WHEN data_type LIKE 'TIMESTAMP%' THEN sent::TIMESTAMPTZ IS DISTINCT FROM held::TIMESTAMPTZ
    WHEN data_type LIKE 'DECIMAL%' THEN sent::DECIMAL(18,8) IS DISTINCT FROM held::DECIMAL(18,8)
    WHEN data_type = 'BIGINT' THEN sent::BIGINT IS DISTINCT FROM held::BIGINT
    WHEN data_type = 'BOOLEAN' THEN lower(sent) IS DISTINCT FROM held
    ELSE sent IS DISTINCT FROM held
END
GROUP BY ALL

WITH newest AS (
    SELECT file_name, 'ECB-' || sha256(file_text)[:16] AS _batch_id
    FROM fx_files JOIN validate_fx_files USING (file_name, file_kind)
    WHERE finding = 'OK' AND file_kind = 'EXTRACT'
        AND file_name NOT IN (SELECT file_name FROM rate_file_lines WHERE try_cast(rate AS DECIMAL(18,8)) IS NULL)
    ORDER BY received_at DESC, file_name DESC LIMIT 1
)
SELECT day::DATE AS rate_date, currency, rate::DECIMAL(18,8) AS units_per_eur, _batch_id
FROM rate_file_lines JOIN newest USING (file_name)
UNION ALL
SELECT * EXCLUDE (_loaded_at) FROM fx_rates WHERE NOT EXISTS (FROM newest)

SELECT table_name, max(_loaded_at) AS last_loaded_at,
    floor((epoch_us(TIMESTAMPTZ '2026-02-10 12:00:00+00') - epoch_us(last_loaded_at)) * 0.000001)::BIGINT
        AS age_seconds,
    CASE WHEN system = 'psp' THEN 6 WHEN table_name = 'fx_rates' THEN 72 ELSE 26 END AS warn_hours,
    CASE WHEN system = 'psp' THEN 12 WHEN table_name = 'fx_rates' THEN 120 ELSE 48 END AS error_hours,
    if(age_seconds <= warn_hours * 3600, 'PASS', if(age_seconds <= error_hours * 3600, 'WARN', 'ERROR')) AS freshness
FROM source_columns LEFT JOIN source_rows USING (table_name)
WHERE place = 1
GROUP BY table_name, system

SELECT day::DATE AS rate_date, currency, try_cast(rate AS DECIMAL(18,8)) AS units_per_eur,
    try_cast((200000000000000000000000000 + units) // (2 * units) * 0.00000001 AS DECIMAL(18,8)) AS eur_per_unit,
    file_name
FROM (
    SELECT *, replace(rate::DECIMAL(38,18)::VARCHAR, '.', '')::HUGEINT AS units FROM rate_file_lines
    WHERE file_name IN (SELECT file_name FROM validate_fx_files WHERE finding = 'OK' AND file_kind = 'RESPONSE')
)
WHERE day BETWEEN '2025-12-25' AND '2026-01-31'
QUALIFY row_number() OVER (PARTITION BY day, currency ORDER BY received_at DESC, file_name DESC) = 1

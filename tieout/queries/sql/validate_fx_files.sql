SELECT file_name, file_kind, count(line) AS observation_count, CASE
    WHEN (file_kind = 'EXTRACT' AND header = ['rate_date', 'currency', 'units_per_eur']
        OR file_kind = 'RESPONSE' AND list_has_all(header,
            ['FREQ', 'CURRENCY', 'CURRENCY_DENOM', 'EXR_TYPE', 'EXR_SUFFIX', 'TIME_PERIOD', 'OBS_VALUE'])
        ) IS NOT TRUE THEN 'BAD_HEADER'
    WHEN count(line) = 0 THEN 'EMPTY'
    WHEN file_kind = 'RESPONSE' AND bool_or(series IS DISTINCT FROM ['D', 'EUR', 'SP00', 'A']) THEN 'WRONG_SERIES'
    WHEN bool_or((regexp_full_match(day, '\d{4}-\d\d-\d\d') AND try_cast(day AS DATE) >= DATE '0001-01-01'
        AND regexp_full_match(rate, '[+-]?(\d+\.?\d*|\.\d+)')) IS NOT TRUE) THEN 'BAD_VALUE'
    WHEN count(DISTINCT (day, ifnull(currency, ''))) < count(*) THEN 'DUPLICATE'
    WHEN bool_or(ifnull(currency, '') NOT IN ('USD', 'GBP', 'PLN', 'SEK')) THEN 'BAD_CURRENCY'
    WHEN min(try_cast(rate AS DOUBLE)) <= 0 THEN 'NOT_POSITIVE'
    ELSE 'OK'
END AS finding
FROM rate_file_lines GROUP BY file_name, file_kind, header

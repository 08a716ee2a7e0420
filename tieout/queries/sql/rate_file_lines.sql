-- The data lines of the landed rate files, with their values as text. A file without any has one null line.
WITH split AS (
    SELECT file_name, file_kind, received_at, [
        [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
        FOR line IN regexp_extract_all(
            if(file_kind = 'RESPONSE' AND file_text[1] = chr(65279), file_text[2:], file_text),
            '(?:"[^"]*"|[^\r\n])+')
    ] AS lines
    FROM fx_files
), listed AS (
    SELECT * EXCLUDE (lines), lines[1] AS header, unnest(if(len(lines) > 1, lines[2:], [NULL])) AS line FROM split
)
SELECT *, line[list_position(header, if(file_kind = 'RESPONSE', 'TIME_PERIOD', 'rate_date'))] AS day,
    line[list_position(header, if(file_kind = 'RESPONSE', 'CURRENCY', 'currency'))] AS currency,
    line[list_position(header, if(file_kind = 'RESPONSE', 'OBS_VALUE', 'units_per_eur'))] AS rate,
    [line[list_position(header, name)] FOR name IN ['FREQ', 'CURRENCY_DENOM', 'EXR_TYPE', 'EXR_SUFFIX']] AS series
FROM listed

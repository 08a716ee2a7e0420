-- Delivery records with their fields unquoted. A record with an unclosed quote has no fields.
SELECT *, if(regexp_full_match(record_text || ',', '(("([^"]|"")*")?([^,"][^,]*)?,)+'), [
        nullif(if(field[1] = '"', replace(regexp_extract(field, '^"(([^"]|"")*)"', 1), '""', '"')
            || regexp_replace(field, '^"([^"]|"")*"', ''), field), '')
        FOR field IN regexp_extract_all(record_text || ',', '((?:"(?:[^"]|"")*")?(?:[^,"][^,]*)?),', 1)
    ], NULL) AS fields
FROM delivery_records

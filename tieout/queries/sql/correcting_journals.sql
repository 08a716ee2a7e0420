WITH due AS (FROM post_event_journals UNION ALL FROM post_settlement_journals), movements AS (
    SELECT source_reference_type, source_reference, account_code, debit_eur_minor - credit_eur_minor AS owed,
        0 AS booked
    FROM due
    UNION ALL
    SELECT e.source_reference_type, e.source_reference, account_code, 0,
        ifnull(debit_eur_minor, 0) - ifnull(credit_eur_minor, 0)
    FROM journal_entries e
    SEMI JOIN due USING (source_reference_type, source_reference)
    JOIN journal_lines l ON l.journal_entry_id IS NOT DISTINCT FROM e.journal_entry_id
    WHERE e.journal_status = 'POSTED'
)
SELECT source_reference_type, source_reference, account_code, sum(owed)::BIGINT AS expected_minor,
    sum(booked)::BIGINT AS posted_minor, greatest(sum(owed - booked), 0)::BIGINT AS debit_eur_minor,
    greatest(sum(booked - owed), 0)::BIGINT AS credit_eur_minor
FROM movements GROUP BY ALL HAVING expected_minor <> posted_minor

SELECT journal_line_id, journal_entry_id, posting_date, account_code, account_name,
    (COLUMNS('(.+)_minor') * 0.01)::DECIMAL(18,2) AS "\1_amount", COLUMNS('^source_'), journal_status, created_at,
    _loaded_at, _batch_id
FROM journal_lines

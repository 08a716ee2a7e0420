SELECT code AS exception_code, 'FINANCIAL_EVENT' AS entity_type, financial_event_id AS entity_id,
    'OPEN_BREAK' AS exception_status, 'CRITICAL' AS severity, event_date AS business_date, currency,
    'financial_event_accounting_context' AS control_source, gap AS exception_amount_eur,
    expected AS expected_amount_eur, difference AS difference_amount_eur
FROM event_accounting_context, LATERAL (VALUES
    ('MISSING_LEDGER_POSTING', 0, abs(event_amount_eur), event_amount_eur, NULL),
    ('LEDGER_AMOUNT_MISMATCH', 1,
        greatest(abs(ledger_debit_minus_expected_amount_eur), abs(ledger_credit_minus_expected_amount_eur)),
        event_amount_eur, NULL),
    ('UNBALANCED_JOURNAL', 1, abs(posted_journal_balance_difference_eur), NULL, posted_journal_balance_difference_eur)
) rules(code, entries, gap, expected, difference)
WHERE event_date <= DATE '2026-01-31' AND posted_journal_entry_count = entries AND (entries = 0 OR gap > 0.01)

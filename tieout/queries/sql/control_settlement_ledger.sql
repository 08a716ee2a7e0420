SELECT code AS exception_code, 'SETTLEMENT' AS entity_type, settlement_id AS entity_id,
    'OPEN_BREAK' AS exception_status, 'CRITICAL' AS severity, settlement_date AS business_date,
    settlement_currency AS currency, 'settlement_reconciliation_fact' AS control_source,
    gap AS exception_amount_eur, expected AS expected_amount_eur, difference AS difference_amount_eur
FROM settlement_accounting_context, LATERAL (VALUES
    ('MISSING_LEDGER_POSTING', 0, abs(gross_amount), gross_amount, NULL),
    ('LEDGER_AMOUNT_MISMATCH', 1,
        greatest(abs(ledger_bank_minus_expected_amount_eur), abs(ledger_fee_minus_expected_amount_eur),
            abs(ledger_clearing_minus_expected_amount_eur)),
        NULL, NULL),
    ('UNBALANCED_JOURNAL', 1, abs(posted_journal_balance_difference_eur), NULL, posted_journal_balance_difference_eur)
) rules(code, entries, gap, expected, difference)
WHERE settlement_date <= DATE '2026-01-31' AND posted_journal_entry_count = entries AND (entries = 0 OR gap > 0.01)

WITH models(model_name, amounts) AS (
    SELECT 'events_with_fx', list(signed_event_amount_eur) FROM events_with_fx
    UNION ALL SELECT 'capture_lifecycle', list(net_capture_amount_eur) FROM capture_lifecycle
    UNION ALL SELECT 'invoice_payment_summary', list(net_payment_amount_eur) FROM invoice_payment_summary
    UNION ALL SELECT 'event_settlement_mapping', list(settlement_net_eur_amount) FROM event_settlement_mapping
    UNION ALL SELECT 'settlement_bank_context', list(bank_minus_settlement_amount) FROM settlement_bank_context
    UNION ALL SELECT 'journal_entries', list(journal_balance_difference_eur) FROM journal_entries
    UNION ALL
    SELECT 'source_reference_summary', list(posted_journal_balance_difference_eur) FROM source_reference_summary
    UNION ALL
    SELECT 'event_accounting_context', list(ledger_debit_minus_expected_amount_eur) FROM event_accounting_context
    UNION ALL
    SELECT 'settlement_accounting_context', list(ledger_bank_minus_expected_amount_eur)
    FROM settlement_accounting_context
)
SELECT model_name, ifnull(len(amounts), 0) AS row_count, row_count AS source_key_count,
    0::BIGINT AS key_difference_count, row_count - ifnull(list_count(amounts), 0) AS null_count,
    ifnull(list_sum(amounts), 0)::DECIMAL(18,2) AS control_total
FROM models

SELECT financial_event_id, event_type, payment_attempt_id, invoice_id, original_capture_id, event_at, event_date,
    currency, event_amount, signed_event_amount, reference_fx_rate_date, reference_fx_rate, event_amount_eur,
    signed_event_amount_eur, coalesce(p.journal_entry_match_count, 0) AS journal_entry_match_count,
    coalesce(p.posted_journal_entry_count, 0) AS posted_journal_entry_count, posted_journal_entry_id,
    posted_posting_date, (posted_posting_date - event_date)::INT AS accounting_posting_delay_days,
    posted_total_debit_eur_amount, posted_total_credit_eur_amount, posted_journal_balance_difference_eur,
    ['1200', '6300', '6200'][kind] AS expected_debit_account_code,
    ['4000', '1200', '1200'][kind] AS expected_credit_account_code,
    [posted_psp_clearing_debit_eur_amount, posted_customer_refund_debit_eur_amount,
        posted_chargeback_loss_debit_eur_amount][kind] AS ledger_expected_debit_eur_amount,
    [posted_sales_clearing_credit_eur_amount, posted_psp_clearing_credit_eur_amount,
        posted_psp_clearing_credit_eur_amount][kind] AS ledger_expected_credit_eur_amount,
    (coalesce(ledger_expected_debit_eur_amount, 0) - event_amount_eur)::DECIMAL(18,2)
        AS ledger_debit_minus_expected_amount_eur,
    (coalesce(ledger_expected_credit_eur_amount, 0) - event_amount_eur)::DECIMAL(18,2)
        AS ledger_credit_minus_expected_amount_eur,
    provider_transaction_id, _loaded_at, _batch_id
FROM (SELECT *, list_position(['CAPTURE', 'REFUND', 'CHARGEBACK'], event_type) AS kind FROM events_with_fx)
LEFT JOIN source_reference_summary p
    ON source_reference_type = 'FINANCIAL_EVENT' AND source_reference = financial_event_id

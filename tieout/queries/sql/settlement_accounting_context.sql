SELECT settlement_id, settlement_date, settlement_currency, gross_amount, fee_amount, net_payout_amount,
    settlement_status, bank_reference, coalesce(p.journal_entry_match_count, 0) AS journal_entry_match_count,
    coalesce(p.posted_journal_entry_count, 0) AS posted_journal_entry_count, posted_journal_entry_id,
    posted_posting_date, (posted_posting_date - settlement_date)::INT AS accounting_posting_delay_days,
    posted_total_debit_eur_amount, posted_total_credit_eur_amount, posted_journal_balance_difference_eur,
    coalesce(posted_bank_debit_eur_amount, 0) AS ledger_bank_debit_eur_amount,
    coalesce(posted_processing_fee_debit_eur_amount, 0) AS ledger_fee_debit_eur_amount,
    coalesce(posted_psp_clearing_credit_eur_amount, 0) AS ledger_psp_clearing_credit_eur_amount,
    (ledger_bank_debit_eur_amount - net_payout_amount)::DECIMAL(18,2) AS ledger_bank_minus_expected_amount_eur,
    (ledger_fee_debit_eur_amount - fee_amount)::DECIMAL(18,2) AS ledger_fee_minus_expected_amount_eur,
    (ledger_psp_clearing_credit_eur_amount - gross_amount)::DECIMAL(18,2)
        AS ledger_clearing_minus_expected_amount_eur,
    created_at, _loaded_at, _batch_id
FROM settlement_bank_context
LEFT JOIN source_reference_summary p ON source_reference_type = 'SETTLEMENT' AND source_reference = settlement_id

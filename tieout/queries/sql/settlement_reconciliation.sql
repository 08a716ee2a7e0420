SELECT b.settlement_id, b.settlement_date, b.settlement_currency, b.gross_amount, b.fee_amount, b.net_payout_amount,
    b.settlement_status, b.bank_reference, COLUMNS('item|^settled_'),
    gross_header_minus_items_amount BETWEEN -0.01 AND 0.01 AND fee_header_minus_items_amount BETWEEN -0.01 AND 0.01
        AND net_header_minus_items_amount BETWEEN -0.01 AND 0.01 AS is_settlement_total_within_tolerance,
    bank_reference_match_count, eligible_bank_receipt_count, COLUMNS('^bank_[^r]'),
    bank_minus_settlement_amount BETWEEN -0.01 AND 0.01 AS is_bank_amount_within_tolerance,
    COLUMNS('^(?:journal|posted|accounting|ledger)_'),
    if(posted_journal_entry_count = 1,
        ledger_bank_minus_expected_amount_eur BETWEEN -0.01 AND 0.01
        AND ledger_fee_minus_expected_amount_eur BETWEEN -0.01 AND 0.01
        AND ledger_clearing_minus_expected_amount_eur BETWEEN -0.01 AND 0.01,
        NULL) AS is_ledger_amount_within_tolerance,
    if(posted_journal_entry_count = 1, posted_journal_balance_difference_eur BETWEEN -0.01 AND 0.01, NULL)
        AS is_journal_balanced_within_tolerance,
    b.created_at, b._loaded_at, b._batch_id
FROM settlement_bank_context b JOIN settlement_accounting_context USING (settlement_id)

WITH checks(check_name, checked_count, failed_count) AS (
    SELECT 'event_settlement', count(*),
        count(*) FILTER (reference_fx_rate IS NULL OR (settlement_item_count, settlement_count) <> (1, 1))
    FROM event_settlement_mapping
    UNION ALL
    SELECT 'event_ledger', count(*), count(*) FILTER (posted_journal_entry_count <> 1
        OR ledger_debit_minus_expected_amount_eur <> 0 OR ledger_credit_minus_expected_amount_eur <> 0)
    FROM event_accounting_context
    UNION ALL
    SELECT 'settlement_ledger', count(*), count(*) FILTER (posted_journal_entry_count <> 1
        OR ledger_bank_minus_expected_amount_eur <> 0 OR ledger_fee_minus_expected_amount_eur <> 0
        OR ledger_clearing_minus_expected_amount_eur <> 0)
    FROM settlement_accounting_context
    UNION ALL
    SELECT 'journal_balance', count(*), count(nullif(journal_balance_difference_eur, 0)) FROM journal_entries
    UNION ALL
    SELECT 'settlement_cash', count(*), count(*) FILTER (gross_amount <> item_gross_eur_amount
        OR fee_amount <> item_fee_eur_amount OR net_payout_amount <> item_net_eur_amount
        OR net_payout_amount <> bank_amount OR (settlement_status = 'PAID' AND eligible_bank_receipt_count <> 1))
    FROM settlement_bank_context
    UNION ALL
    SELECT 'payment_flags', count(*), count(*) - count(*) FILTER (invoice_capture_count = 1
        AND settlement_count = 1 AND NOT is_fx_rate_outlier AND capture_amount_matches_invoice
        AND is_product_mapped AND is_ledger_amount_within_tolerance AND is_journal_balanced_within_tolerance)
    FROM payment_reconciliation
    UNION ALL
    SELECT 'settlement_flags', count(*), count(*) - count(*) FILTER (is_settlement_total_within_tolerance
        AND is_ledger_amount_within_tolerance AND is_journal_balanced_within_tolerance
        AND if(settlement_status = 'PAID', is_bank_amount_within_tolerance, true))
    FROM settlement_reconciliation
    UNION ALL
    SELECT 'no_exceptions', count(*), count(*) FROM reconciliation_exceptions
    UNION ALL
    SELECT 'daily_status', count(*), count(*) FILTER (
        greatest(unvalued_capture_count, pending_capture_count, open_break_capture_count, exception_count) > 0)
    FROM finance_daily
)
SELECT *, failed_count = 0 AS is_passed FROM checks

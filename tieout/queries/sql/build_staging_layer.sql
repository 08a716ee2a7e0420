WITH amounts(table_name, column_name, cents) AS (
    SELECT 'products', 'list_price_amount', list(list_price_minor) FROM products
    UNION ALL SELECT 'invoices', 'subtotal_amount', list(subtotal_minor) FROM invoices
    UNION ALL SELECT 'invoices', 'tax_amount', list(tax_minor) FROM invoices
    UNION ALL SELECT 'invoices', 'total_amount', list(total_minor) FROM invoices
    UNION ALL SELECT 'payment_attempts', 'attempt_amount', list(amount_minor) FROM payment_attempts
    UNION ALL SELECT 'financial_events', 'event_amount', list(amount_minor) FROM financial_events
    UNION ALL
    SELECT 'financial_events', 'signed_event_amount', list((signed_event_amount * 100)::BIGINT) FROM events_with_fx
    UNION ALL SELECT 'settlements', 'gross_amount', list(gross_amount_minor) FROM settlements
    UNION ALL SELECT 'settlements', 'fee_amount', list(fee_amount_minor) FROM settlements
    UNION ALL SELECT 'settlements', 'net_payout_amount', list(net_payout_minor) FROM settlements
    UNION ALL SELECT 'settlement_items', 'transaction_amount', list(transaction_amount_minor) FROM settlement_items
    UNION ALL
    SELECT 'settlement_items', 'settlement_gross_eur_amount', list(settlement_gross_eur_minor) FROM settlement_items
    UNION ALL SELECT 'settlement_items', 'fee_eur_amount', list(fee_eur_minor) FROM settlement_items
    UNION ALL
    SELECT 'settlement_items', 'settlement_net_eur_amount', list(settlement_net_eur_minor) FROM settlement_items
    UNION ALL SELECT 'statement_transactions', 'bank_amount', list(amount_minor) FROM statement_transactions
    UNION ALL SELECT 'journal_lines', 'debit_eur_amount', list(debit_eur_minor) FROM journal_lines
    UNION ALL SELECT 'journal_lines', 'credit_eur_amount', list(credit_eur_minor) FROM journal_lines
)
SELECT table_name, column_name, ifnull(len(cents), 0) AS row_count,
    row_count - ifnull(list_count(cents), 0) AS null_count,
    ifnull(len([x FOR x IN cents IF x < 0]), 0) AS negative_count,
    (ifnull(list_sum(cents), 0) * 0.01)::DECIMAL(18,2) AS control_total
FROM amounts

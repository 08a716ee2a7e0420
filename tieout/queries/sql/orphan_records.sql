WITH targets(target, id) AS (
    SELECT table_name, record_key FROM source_rows
    UNION ALL SELECT 'captures', financial_event_id FROM financial_events WHERE event_type = 'CAPTURE'
    UNION ALL SELECT 'transfers', bank_reference FROM settlements
), links(table_name, record_key, column_name, missing_value, target) AS (
    SELECT 'subscriptions', subscription_id, 'product_id', product_id, 'products' FROM subscriptions
    UNION ALL SELECT 'invoices', invoice_id, 'product_id', product_id, 'products' FROM invoices
    UNION ALL SELECT 'invoices', invoice_id, 'subscription_id', subscription_id, 'subscriptions' FROM invoices
    UNION ALL SELECT 'payment_attempts', payment_attempt_id, 'invoice_id', invoice_id, 'invoices' FROM payment_attempts
    UNION ALL SELECT 'financial_events', financial_event_id, 'invoice_id', invoice_id, 'invoices' FROM financial_events
    UNION ALL
    SELECT 'financial_events', financial_event_id, 'payment_attempt_id', payment_attempt_id, 'payment_attempts'
    FROM financial_events WHERE event_type = 'CAPTURE'
    UNION ALL
    SELECT 'financial_events', financial_event_id, 'original_capture_id', original_capture_id, 'captures'
    FROM financial_events WHERE event_type IN ('REFUND', 'CHARGEBACK')
    UNION ALL
    SELECT 'settlement_items', settlement_item_id, 'settlement_id', settlement_id, 'settlements' FROM settlement_items
    UNION ALL
    SELECT 'settlement_items', settlement_item_id, 'financial_event_id', financial_event_id, 'financial_events'
    FROM settlement_items
    UNION ALL
    SELECT 'statement_transactions', bank_transaction_id, 'payment_reference', payment_reference, 'transfers'
    FROM bank_receipts
    UNION ALL
    SELECT 'journal_lines', journal_line_id, 'source_reference', source_reference,
        CASE source_reference_type WHEN 'FINANCIAL_EVENT' THEN 'financial_events'
            WHEN 'SETTLEMENT' THEN 'settlements' END
    FROM journal_lines
)
SELECT * EXCLUDE (target) FROM links l ANTI JOIN targets t ON l.target = t.target AND missing_value = id

-- Every row of the ten source tables as JSON, with its table and the value of its first column.
WITH stored(table_name, record_key, fields, _loaded_at) AS (
    SELECT 'products', product_id, to_json(t), _loaded_at FROM products t
    UNION ALL SELECT 'subscriptions', subscription_id, to_json(t), _loaded_at FROM subscriptions t
    UNION ALL SELECT 'invoices', invoice_id, to_json(t), _loaded_at FROM invoices t
    UNION ALL SELECT 'payment_attempts', payment_attempt_id, to_json(t), _loaded_at FROM payment_attempts t
    UNION ALL SELECT 'financial_events', financial_event_id, to_json(t), _loaded_at FROM financial_events t
    UNION ALL SELECT 'settlements', settlement_id, to_json(t), _loaded_at FROM settlements t
    UNION ALL SELECT 'settlement_items', settlement_item_id, to_json(t), _loaded_at FROM settlement_items t
    UNION ALL
    SELECT 'statement_transactions', bank_transaction_id, to_json(t), _loaded_at FROM statement_transactions t
    UNION ALL SELECT 'journal_lines', journal_line_id, to_json(t), _loaded_at FROM journal_lines t
    UNION ALL SELECT 'fx_rates', rate_date || ',' || currency, to_json(t), _loaded_at FROM fx_rates t
)
FROM stored

SELECT COLUMNS('^[a-z]+_(?:id|date)$'), currency, (COLUMNS('(.+)_minor') * 0.01)::DECIMAL(18,2) AS "\1_amount",
    invoice_status, created_at, updated_at, _loaded_at, _batch_id
FROM invoices

-- Stored and delivered invoices together. A stored one has no origin.
SELECT fields[1] AS invoice_id, fields[2] AS subscription_id, fields[3] AS customer_id, fields[4] AS product_id,
    fields[5]::DATE AS invoice_date, fields[6]::DATE AS due_date, fields[7] AS currency,
    fields[8]::BIGINT AS subtotal_minor, fields[9]::BIGINT AS tax_minor, fields[10]::BIGINT AS total_minor,
    fields[11] AS invoice_status, fields[12]::TIMESTAMPTZ AS created_at, fields[13]::TIMESTAMPTZ AS updated_at,
    _batch_id, is_accepted, (run_id, record_no) AS origin
FROM readable_records WHERE table_name = 'invoices'
UNION ALL
SELECT * EXCLUDE (_loaded_at), true, NULL FROM invoices

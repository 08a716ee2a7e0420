SELECT fields[1] AS financial_event_id, fields[2] AS event_type, fields[3] AS payment_attempt_id,
    fields[4] AS invoice_id, fields[5] AS original_capture_id, fields[6]::TIMESTAMPTZ AS event_at,
    fields[7] AS currency, fields[8]::BIGINT AS amount_minor, fields[9] AS provider_transaction_id, _batch_id,
    is_accepted, (run_id, record_no) AS origin
FROM readable_records ANTI JOIN financial_events ON financial_event_id = record_key
WHERE table_name = 'financial_events'

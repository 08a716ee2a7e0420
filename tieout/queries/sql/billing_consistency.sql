WITH captures AS (
    SELECT e.*, a AS attempt FROM financial_events e LEFT JOIN payment_attempts a USING (payment_attempt_id)
    WHERE event_type = 'CAPTURE'
), reversals AS (
    SELECT e.*, p AS parent FROM financial_events e
    LEFT JOIN financial_events p ON p.financial_event_id = e.original_capture_id
    WHERE e.event_type IN ('REFUND', 'CHARGEBACK')
), compared(table_name, record_key, rule_name, observed_value, expected_value) AS (
    SELECT 'invoices', invoice_id, 'INVOICE_TOTAL', total_minor::TEXT, (subtotal_minor::HUGEINT + tax_minor)::TEXT
    FROM invoices
    UNION ALL
    SELECT 'invoices', invoice_id, 'SUCCESS_COUNT',
        (SELECT count(*) FROM payment_attempts a WHERE a.invoice_id = i.invoice_id AND status = 'SUCCEEDED'),
        if(invoice_status = 'PAID', 1, 0)
    FROM invoices i WHERE invoice_status IN ('PAID', 'UNCOLLECTIBLE')
    UNION ALL
    SELECT 'payment_attempts', payment_attempt_id, 'CAPTURE_COUNT',
        (SELECT count(*) FROM captures c WHERE c.payment_attempt_id = a.payment_attempt_id), 1
    FROM payment_attempts a WHERE status = 'SUCCEEDED'
    UNION ALL
    SELECT 'financial_events', financial_event_id, 'ATTEMPT_STATUS', attempt.status, 'SUCCEEDED' FROM captures
    UNION ALL
    SELECT 'financial_events', financial_event_id, unnest(['CAPTURE_AMOUNT', 'CAPTURE_CURRENCY']),
        unnest([amount_minor::TEXT, currency]), unnest([attempt.amount_minor::TEXT, attempt.currency])
    FROM captures WHERE attempt._batch_id IS NOT NULL
    UNION ALL
    SELECT 'financial_events', financial_event_id, 'PARENT_TYPE', parent.event_type, 'CAPTURE' FROM reversals
    UNION ALL
    SELECT 'financial_events', financial_event_id, unnest(['REVERSAL_INVOICE', 'REVERSAL_CURRENCY']),
        unnest([invoice_id, currency]), unnest([parent.invoice_id, parent.currency])
    FROM reversals WHERE parent.event_type = 'CAPTURE'
)
SELECT * FROM compared WHERE observed_value IS DISTINCT FROM expected_value
UNION ALL
SELECT 'financial_events', financial_event_id, 'REVERSAL_AMOUNT', amount_minor::TEXT, NULL
FROM reversals WHERE coalesce(amount_minor, 0) <= 0

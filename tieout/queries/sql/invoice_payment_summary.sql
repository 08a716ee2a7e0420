SELECT i.invoice_id, subscription_id, customer_id, product_id, invoice_date, due_date,
    currency AS invoice_currency, (subtotal_minor * 0.01)::DECIMAL(18,2) AS subtotal_amount,
    (tax_minor * 0.01)::DECIMAL(18,2) AS tax_amount, (total_minor * 0.01)::DECIMAL(18,2) AS total_amount,
    invoice_status, tried.*, taken.*, capture_count > 0 AS has_capture, refund_event_count > 0 AS has_refund,
    chargeback_event_count > 0 AS has_chargeback, created_at, updated_at, _loaded_at, _batch_id
FROM invoices i,
LATERAL (
    SELECT count(*) AS payment_attempt_count,
        count(*) FILTER (status = 'SUCCEEDED') AS successful_attempt_count,
        count(*) FILTER (status = 'DECLINED') AS declined_attempt_count,
        count(*) FILTER (status = 'CANCELLED') AS cancelled_attempt_count,
        min(attempted_at) AS first_attempt_at, max(attempted_at) AS last_attempt_at,
        min(attempted_at) FILTER (status = 'SUCCEEDED') AS first_successful_attempt_at,
        max(attempted_at) FILTER (status = 'SUCCEEDED') AS last_successful_attempt_at
    FROM payment_attempts a WHERE a.invoice_id = i.invoice_id
) tried,
LATERAL (
    SELECT count(*) AS capture_count, min(capture_at) AS first_capture_at, max(capture_at) AS last_capture_at,
        coalesce(sum(c.capture_amount), 0)::DECIMAL(18,2) AS capture_amount,
        if(bool_or(c.capture_amount_eur IS NULL), NULL, sum(c.capture_amount_eur))::DECIMAL(18,2)
            AS capture_amount_eur,
        coalesce(sum(c.refund_event_count), 0)::BIGINT AS refund_event_count,
        coalesce(sum(c.refund_amount), 0)::DECIMAL(18,2) AS refund_amount,
        if(bool_or(c.refund_amount_eur IS NULL), NULL, sum(c.refund_amount_eur))::DECIMAL(18,2)
            AS refund_amount_eur,
        coalesce(sum(c.chargeback_event_count), 0)::BIGINT AS chargeback_event_count,
        coalesce(sum(c.chargeback_amount), 0)::DECIMAL(18,2) AS chargeback_amount,
        if(bool_or(c.chargeback_amount_eur IS NULL), NULL, sum(c.chargeback_amount_eur))::DECIMAL(18,2)
            AS chargeback_amount_eur,
        coalesce(sum(c.net_capture_amount), 0)::DECIMAL(18,2) AS net_payment_amount,
        if(bool_or(c.net_capture_amount_eur IS NULL), NULL, sum(c.net_capture_amount_eur))::DECIMAL(18,2)
            AS net_payment_amount_eur
    FROM capture_lifecycle c WHERE c.invoice_id = i.invoice_id
) taken

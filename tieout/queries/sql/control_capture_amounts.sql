SELECT 'CAPTURE_AMOUNT_MISMATCH' AS exception_code, 'CAPTURE' AS entity_type, financial_event_id AS entity_id,
    'OPEN_BREAK' AS exception_status, 'CRITICAL' AS severity, event_date AS business_date, currency,
    'payment_reconciliation_fact' AS control_source,
    abs(round((event_amount - billed) * rate, 2))::DECIMAL(18,2) AS exception_amount_eur,
    event_amount_eur AS observed_amount_eur, round(billed * rate, 2)::DECIMAL(18,2) AS expected_amount_eur,
    round((event_amount - billed) * rate, 2)::DECIMAL(18,2) AS difference_amount_eur
FROM (
    SELECT e.*, total_minor * 0.01 AS billed, if(e.currency = i.currency, reference_fx_rate, NULL) AS rate
    FROM events_with_fx e JOIN invoices i USING (invoice_id)
    WHERE e.currency <> i.currency OR event_amount <> billed
)
WHERE event_type = 'CAPTURE' AND event_date <= DATE '2026-01-31'

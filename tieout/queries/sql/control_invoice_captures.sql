SELECT if(has_capture, 'DUPLICATE_CAPTURE', 'MISSING_CAPTURE') AS exception_code, 'INVOICE' AS entity_type,
    invoice_id AS entity_id, 'OPEN_BREAK' AS exception_status, 'CRITICAL' AS severity, invoice_date AS business_date,
    invoice_currency AS currency, 'invoice_payment_summary' AS control_source,
    abs(if(has_capture, coalesce(capture_amount_eur, taken), billed)) AS exception_amount_eur,
    taken AS observed_amount_eur, billed AS expected_amount_eur,
    (taken - billed)::DECIMAL(18,2) AS difference_amount_eur
FROM (
    SELECT *, if(invoice_currency = 'EUR', capture_amount, NULL) AS taken,
        if(invoice_currency = 'EUR', total_amount, NULL) AS billed
    FROM invoice_payment_summary
)
WHERE invoice_date <= DATE '2026-01-31'
    AND if(has_capture, capture_count > 1, invoice_status = 'PAID' OR successful_attempt_count > 0)

WITH suspects(code, kind, id, day, currency, source, observed, expected) AS (
    SELECT 'INVALID_REFUND', 'FINANCIAL_EVENT', financial_event_id, event_date, currency,
        'financial_event_reference', event_amount_eur, 0
    FROM events_with_fx ANTI JOIN capture_lifecycle ON capture_id = original_capture_id
    WHERE event_type = 'REFUND'
    UNION ALL
    SELECT 'OVER_REFUND', 'CAPTURE', capture_id, capture_date, currency, 'capture_lifecycle', refund_amount_eur,
        capture_amount_eur
    FROM capture_lifecycle WHERE refund_amount > capture_amount
)
SELECT code AS exception_code, kind AS entity_type, id AS entity_id, 'OPEN_BREAK' AS exception_status,
    'CRITICAL' AS severity, day AS business_date, currency, source AS control_source,
    abs(observed - expected)::DECIMAL(18,2) AS exception_amount_eur, observed AS observed_amount_eur,
    expected AS expected_amount_eur, (observed - expected)::DECIMAL(18,2) AS difference_amount_eur
FROM suspects WHERE day <= DATE '2026-01-31'

SELECT if(settlement_count = 0, 'MISSING_SETTLEMENT', 'LATE_SETTLEMENT') AS exception_code,
    'FINANCIAL_EVENT' AS entity_type, financial_event_id AS entity_id,
    if(settlement_count = 1, 'RESOLVED', if(is_overdue, 'OPEN_BREAK', 'PENDING')) AS exception_status,
    if(settlement_count = 1, 'WARNING', if(is_overdue, 'CRITICAL', 'INFO')) AS severity,
    event_date AS business_date, currency, 'financial_event_settlement_mapping' AS control_source,
    abs(event_amount_eur) AS exception_amount_eur, waited::INT AS age_days
FROM (
    SELECT *, if(settlement_count = 0, DATE '2026-01-31', settlement_date) - event_date AS waited,
        waited > 5 AS is_overdue
    FROM event_settlement_mapping
)
WHERE (settlement_count = 0 AND waited >= 0)
    OR (settlement_count = 1 AND is_overdue AND settlement_date <= DATE '2026-01-31')

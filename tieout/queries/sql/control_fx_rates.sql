SELECT if(is_unrated, 'MISSING_FX_RATE', 'FX_RATE_OUTLIER') AS exception_code, 'FINANCIAL_EVENT' AS entity_type,
    financial_event_id AS entity_id, 'OPEN_BREAK' AS exception_status,
    if(is_unrated, 'CRITICAL', 'WARNING') AS severity, event_date AS business_date, currency,
    if(is_unrated, 'reference_fx_enrichment', 'financial_event_settlement_mapping') AS control_source,
    round(abs(event_amount_eur::DECIMAL(20,2)) * distance, 2)::DECIMAL(18,2) AS exception_amount_eur
FROM (
    SELECT *, reference_fx_rate IS NULL AS is_unrated, abs(psp_fx_rate_variance_ratio) AS distance
    FROM event_settlement_mapping
)
WHERE event_date <= DATE '2026-01-31' AND (is_unrated OR distance > 0.03)

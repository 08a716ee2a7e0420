SELECT 'SETTLEMENT_TOTAL_MISMATCH' AS exception_code, 'SETTLEMENT' AS entity_type, settlement_id AS entity_id,
    'OPEN_BREAK' AS exception_status, 'CRITICAL' AS severity, settlement_date AS business_date,
    settlement_currency AS currency, 'settlement_reconciliation_fact' AS control_source, gap AS exception_amount_eur
FROM (SELECT *, list_max([abs(x) FOR x IN [*COLUMNS('_header_minus_items_')]]) AS gap FROM settlement_bank_context)
WHERE settlement_date <= DATE '2026-01-31' AND gap > 0.01

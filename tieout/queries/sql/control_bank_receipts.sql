SELECT if(is_missing, 'MISSING_BANK_RECEIPT', 'BANK_AMOUNT_MISMATCH') AS exception_code,
    'SETTLEMENT' AS entity_type, settlement_id AS entity_id,
    if(is_awaited, 'PENDING', 'OPEN_BREAK') AS exception_status, if(is_awaited, 'INFO', 'CRITICAL') AS severity,
    settlement_date AS business_date, settlement_currency AS currency,
    'settlement_reconciliation_fact' AS control_source,
    if(is_missing, abs(net_payout_amount), gap) AS exception_amount_eur,
    if(is_missing, waited, bank_delay_days)::INT AS age_days, bank_amount AS observed_amount_eur,
    net_payout_amount AS expected_amount_eur, bank_minus_settlement_amount AS difference_amount_eur
FROM (
    SELECT *, DATE '2026-01-31' - settlement_date AS waited, abs(bank_minus_settlement_amount) AS gap,
        settlement_status = 'PAID' AND eligible_bank_receipt_count = 0 AS is_missing,
        is_missing AND waited <= 2 AS is_awaited
    FROM settlement_bank_context
)
WHERE waited >= 0 AND (is_missing OR gap > 0.01)

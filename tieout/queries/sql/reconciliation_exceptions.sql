WITH raised AS (
    FROM control_invoice_captures
    UNION ALL BY NAME FROM control_capture_amounts
    UNION ALL BY NAME FROM control_refunds
    UNION ALL BY NAME FROM control_settlement_timing
    UNION ALL BY NAME FROM control_settlement_totals
    UNION ALL BY NAME FROM control_bank_receipts
    UNION ALL BY NAME FROM control_event_ledger
    UNION ALL BY NAME FROM control_settlement_ledger
    UNION ALL BY NAME FROM control_fx_rates
    UNION ALL BY NAME FROM control_product_mapping
), entities(entity_type, entity_id, product_id, _loaded_at, _batch_id) AS (
    SELECT 'INVOICE', invoice_id, product_id, _loaded_at, _batch_id FROM invoices
    UNION ALL
    SELECT 'SETTLEMENT', settlement_id, NULL, _loaded_at, _batch_id FROM settlements
    UNION ALL
    SELECT unnest(['CAPTURE', 'FINANCIAL_EVENT']), financial_event_id, product_id, e._loaded_at, e._batch_id
    FROM financial_events e LEFT JOIN invoices USING (invoice_id)
)
SELECT concat_ws(':', exception_code, entity_type, entity_id) AS exception_id, exception_code, exception_status,
    severity, entity_type, entity_id, business_date, DATE '2026-01-31' AS as_of_date, e.product_id, product_name,
    product_family, raised.currency, exception_amount_eur, age_days, observed_amount_eur, expected_amount_eur,
    difference_amount_eur, control_source, e._loaded_at, e._batch_id
FROM raised JOIN entities e USING (entity_type, entity_id) LEFT JOIN products USING (product_id)

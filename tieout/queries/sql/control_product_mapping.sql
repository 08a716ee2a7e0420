SELECT 'UNMAPPED_PRODUCT' AS exception_code, 'INVOICE' AS entity_type, invoice_id AS entity_id,
    'OPEN_BREAK' AS exception_status, 'WARNING' AS severity, invoice_date AS business_date,
    invoice_currency AS currency, 'invoice_product_mapping' AS control_source,
    abs(coalesce(capture_amount_eur, if(invoice_currency = 'EUR', total_amount, NULL))) AS exception_amount_eur
FROM invoice_payment_summary ANTI JOIN products USING (product_id)
WHERE product_id IS NOT NULL AND invoice_date <= DATE '2026-01-31'

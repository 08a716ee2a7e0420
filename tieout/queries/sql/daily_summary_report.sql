SELECT row_number() OVER (ORDER BY business_date, product_id NULLS FIRST, currency NULLS LAST) AS row_no,
    business_date, product_id, product_name, product_family, currency, invoice_count, capture_count, capture_amount,
    valued_capture_amount_eur, unvalued_capture_count, reconciled_capture_amount_eur, open_break_capture_amount_eur,
    amount_reconciliation_rate, refund_amount, chargeback_amount, exception_count, open_break_exception_count,
    critical_exception_count, gross_exception_amount_eur
FROM finance_daily

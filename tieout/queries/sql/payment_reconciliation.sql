SELECT capture_id, c.payment_attempt_id, c.invoice_id, subscription_id, customer_id, i.product_id, product_name,
    product_family, p.product_id IS NOT NULL AS is_product_mapped, invoice_date, due_date, invoice_status,
    invoice_currency, total_amount AS invoice_total_amount, capture_at, capture_date, c.currency AS capture_currency,
    c.capture_amount, c.capture_amount_eur, c.reference_fx_rate_date, c.reference_fx_rate, c.reference_fx_age_days,
    capture_count AS invoice_capture_count, c.currency = invoice_currency AS capture_currency_matches_invoice,
    if(capture_currency_matches_invoice, c.capture_amount - total_amount, NULL)::DECIMAL(18,2)
        AS capture_minus_invoice_amount,
    capture_currency_matches_invoice IS NOT FALSE AND c.capture_amount = total_amount
        AS capture_amount_matches_invoice,
    c.refund_event_count, c.refund_amount, c.refund_amount_eur, c.chargeback_event_count, c.chargeback_amount,
    c.chargeback_amount_eur, net_capture_amount, net_capture_amount_eur, c.has_refund, c.has_chargeback,
    COLUMNS('^(?:settlement|psp)_'), psp_fx_rate_variance_ratio NOT BETWEEN -0.03 AND 0.03 AS is_fx_rate_outlier,
    COLUMNS('journal_entry|posting_d|expected'), posted_journal_balance_difference_eur,
    if(posted_journal_entry_count = 1,
        greatest(abs(ledger_debit_minus_expected_amount_eur), abs(ledger_credit_minus_expected_amount_eur)) <= 0.01,
        NULL) AS is_ledger_amount_within_tolerance,
    if(posted_journal_entry_count = 1, posted_journal_balance_difference_eur BETWEEN -0.01 AND 0.01, NULL)
        AS is_journal_balanced_within_tolerance,
    c.provider_transaction_id, c._loaded_at, c._batch_id
FROM capture_lifecycle c
JOIN event_settlement_mapping m ON m.financial_event_id = capture_id
JOIN event_accounting_context a ON a.financial_event_id = capture_id
LEFT JOIN invoice_payment_summary i ON i.invoice_id = c.invoice_id
LEFT JOIN products p ON p.product_id = i.product_id

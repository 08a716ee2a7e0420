SELECT 'JL-F-' || financial_event_id || '-' || account_code AS journal_line_id,
    'JE-F-' || financial_event_id AS journal_entry_id, event_date + 1 AS posting_date, account_code, account_name,
    if(is_debit, round(amount_minor * rate), 0)::BIGINT AS debit_eur_minor,
    if(is_debit, 0, round(amount_minor * rate))::BIGINT AS credit_eur_minor, 'PSP' AS source_system,
    'FINANCIAL_EVENT' AS source_reference_type, financial_event_id AS source_reference, 'POSTED' AS journal_status
FROM bookable_events JOIN (VALUES
    ('CAPTURE', true, '1200', 'PSP_CLEARING'), ('CAPTURE', false, '4000', 'SALES_CLEARING'),
    ('REFUND', true, '6300', 'CUSTOMER_REFUNDS'), ('REFUND', false, '1200', 'PSP_CLEARING'),
    ('CHARGEBACK', true, '6200', 'CHARGEBACK_LOSS'), ('CHARGEBACK', false, '1200', 'PSP_CLEARING')
) legs(event_type, is_debit, account_code, account_name) USING (event_type)

SELECT 'JL-S-' || settlement_id || '-' || account_code AS journal_line_id,
    'JE-S-' || settlement_id AS journal_entry_id, settlement_date + 1 AS posting_date, legs.*,
    'PSP' AS source_system, 'SETTLEMENT' AS source_reference_type, settlement_id AS source_reference,
    'POSTED' AS journal_status
FROM settlements, LATERAL (VALUES
    ('1100', 'BANK', net_payout_minor, 0), ('6100', 'PAYMENT_PROCESSING_FEES', fee_amount_minor, 0),
    ('1200', 'PSP_CLEARING', 0, gross_amount_minor)
) legs(account_code, account_name, debit_eur_minor, credit_eur_minor)
WHERE settlement_date IS NOT NULL AND gross_amount_minor + fee_amount_minor + net_payout_minor IS NOT NULL
    AND (account_code <> '6100' OR fee_amount_minor > 0)
